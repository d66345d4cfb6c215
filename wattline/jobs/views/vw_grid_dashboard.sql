-- Per node: load utilisation, assets by status, mean battery charge and open critical events.
WITH counts AS (
  SELECT grid_node_id AS node_id, count(DISTINCT asset_id) AS total_assets,
    count_if(asset_status = 'ACTIVE') AS assets_active,
    count_if(asset_status = 'DISCHARGING') AS batteries_discharging,
    count_if(asset_status = 'FAULT') AS assets_in_fault
  FROM {energy_asset} GROUP BY grid_node_id
), charge AS (
  SELECT grid_node_id AS node_id, try_divide(sum(current_soc), count(current_soc)) AS mean_soc
  FROM {energy_asset} JOIN {storage_asset} USING (asset_id) GROUP BY grid_node_id
), alerts AS (
  SELECT node_id, count(*) AS open_events
  FROM {grid_event} WHERE resolved_ts IS NULL AND severity = 'CRITICAL' GROUP BY node_id
)
SELECT node_id, node_name, node_status, current_load_mw, max_load_mw,
  CAST(round(try_divide(current_load_mw, max_load_mw) * 100, 1) AS DECIMAL(12,1)) AS load_utilisation_pct,
  coalesce(total_assets, 0L) AS total_assets, coalesce(assets_active, 0L) AS assets_active,
  coalesce(batteries_discharging, 0L) AS batteries_discharging, coalesce(assets_in_fault, 0L) AS assets_in_fault,
  CAST(round(mean_soc, 1) AS DECIMAL(6,1)) AS avg_battery_soc_pct,
  coalesce(open_events, 0L) AS open_critical_events
FROM {grid_node} LEFT JOIN counts USING (node_id) LEFT JOIN charge USING (node_id) LEFT JOIN alerts USING (node_id)
