-- Non-NULL references naming no parent row, per distinct missing id.
WITH r AS (
  SELECT 'energy_asset' AS table_name, 'grid_node_id' AS column_name, grid_node_id AS missing_id FROM energy_asset
    WHERE grid_node_id IS NOT NULL AND grid_node_id NOT IN (SELECT node_id FROM grid_node WHERE node_id IS NOT NULL)
  UNION ALL SELECT 'prosumer_account', 'grid_node_id', grid_node_id FROM prosumer_account
    WHERE grid_node_id IS NOT NULL AND grid_node_id NOT IN (SELECT node_id FROM grid_node WHERE node_id IS NOT NULL)
  UNION ALL SELECT 'grid_event', 'node_id', node_id FROM grid_event
    WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM grid_node WHERE node_id IS NOT NULL)
  UNION ALL SELECT 'generation_asset', 'asset_id', asset_id FROM generation_asset
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'storage_asset', 'asset_id', asset_id FROM storage_asset
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'prosumer_asset', 'asset_id', asset_id FROM prosumer_asset
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'energy_transaction', 'asset_id', asset_id FROM energy_transaction
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'grid_event', 'asset_id', asset_id FROM grid_event
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL)
  UNION ALL SELECT 'prosumer_asset', 'prosumer_id', prosumer_id FROM prosumer_asset
    WHERE prosumer_id IS NOT NULL AND prosumer_id NOT IN (SELECT prosumer_id FROM prosumer_account WHERE prosumer_id IS NOT NULL)
  UNION ALL SELECT 'energy_transaction', 'prosumer_id', prosumer_id FROM energy_transaction
    WHERE prosumer_id IS NOT NULL AND prosumer_id NOT IN (SELECT prosumer_id FROM prosumer_account WHERE prosumer_id IS NOT NULL)
)
SELECT table_name, column_name, missing_id, count(*) AS rows FROM r GROUP BY ALL
