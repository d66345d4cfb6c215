-- Nodes, assets, generators and batteries breaking their tables' rules.
SELECT * FROM (
  SELECT 'grid_node' AS table_name, node_id AS id, list_filter([
    CASE WHEN length(node_name) > 120 THEN 'NODE_NAME_TOO_LONG' END,
    CASE WHEN node_type NOT IN ('SUBSTATION', 'TRANSFORMER', 'DISTRIBUTION') THEN 'NODE_TYPE_DOMAIN' END,
    CASE WHEN node_status NOT IN ('NORMAL', 'STRESSED', 'BLACKOUT', 'MAINTENANCE') THEN 'NODE_STATUS_DOMAIN' END,
    CASE WHEN current_load_mw < 0 THEN 'CURRENT_LOAD_NEGATIVE' END,
    CASE WHEN node_name IS NULL THEN 'NODE_NAME_NULL' END,
    CASE WHEN lon IS NULL THEN 'LON_NULL' END,
    CASE WHEN lat IS NULL THEN 'LAT_NULL' END,
    CASE WHEN max_load_mw IS NULL THEN 'MAX_LOAD_MW_NULL' END
  ], lambda x: x IS NOT NULL) AS reasons FROM grid_node
  UNION ALL
  SELECT 'energy_asset', asset_id, list_filter([
    CASE WHEN asset_type NOT IN ('SOLAR', 'WIND', 'BATTERY', 'INVERTER') THEN 'ASSET_TYPE_DOMAIN' END,
    CASE WHEN length(manufacturer) > 100 THEN 'MANUFACTURER_TOO_LONG' END,
    CASE WHEN length(model_number) > 100 THEN 'MODEL_NUMBER_TOO_LONG' END,
    CASE WHEN asset_status NOT IN ('ACTIVE', 'IDLE', 'FAULT', 'MAINTENANCE', 'DISCHARGING') THEN 'ASSET_STATUS_DOMAIN' END,
    CASE WHEN lon IS NULL THEN 'LON_NULL' END,
    CASE WHEN lat IS NULL THEN 'LAT_NULL' END,
    CASE WHEN asset_type IS NULL THEN 'ASSET_TYPE_NULL' END,
    CASE WHEN manufacturer IS NULL THEN 'MANUFACTURER_NULL' END,
    CASE WHEN installation_date IS NULL THEN 'INSTALLATION_DATE_NULL' END,
    CASE WHEN grid_node_id IS NULL THEN 'GRID_NODE_ID_NULL' END
  ], lambda x: x IS NOT NULL) FROM energy_asset
  UNION ALL
  SELECT 'generation_asset', asset_id, list_filter([
    CASE WHEN max_output_kw <= 0 THEN 'MAX_OUTPUT_NOT_POSITIVE' END,
    CASE WHEN panel_efficiency NOT BETWEEN 0 AND 100 THEN 'PANEL_EFFICIENCY_RANGE' END,
    CASE WHEN max_output_kw IS NULL THEN 'MAX_OUTPUT_KW_NULL' END,
    CASE WHEN panel_efficiency IS NULL THEN 'PANEL_EFFICIENCY_NULL' END
  ], lambda x: x IS NOT NULL) FROM generation_asset
  UNION ALL
  SELECT 'storage_asset', asset_id, list_filter([
    CASE WHEN capacity_kwh <= 0 THEN 'CAPACITY_NOT_POSITIVE' END,
    CASE WHEN current_soc NOT BETWEEN 0 AND 100 THEN 'CURRENT_SOC_RANGE' END,
    CASE WHEN chemistry NOT IN ('LFP', 'NMC', 'NCA', 'VRLA') THEN 'CHEMISTRY_DOMAIN' END,
    CASE WHEN capacity_kwh IS NULL THEN 'CAPACITY_KWH_NULL' END,
    CASE WHEN current_soc IS NULL THEN 'CURRENT_SOC_NULL' END
  ], lambda x: x IS NOT NULL) FROM storage_asset
) WHERE len(reasons) > 0
