-- Row counts of the nine stored tables and their rows holding a dangling reference.
WITH n AS (SELECT node_id FROM grid_node WHERE node_id IS NOT NULL),
a AS (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL),
p AS (SELECT prosumer_id FROM prosumer_account WHERE prosumer_id IS NOT NULL)
SELECT 'grid_node' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS orphan_count FROM grid_node
UNION ALL SELECT 'energy_asset', count(*), count(*) FILTER (WHERE grid_node_id IS NOT NULL AND grid_node_id NOT IN (SELECT * FROM n)) FROM energy_asset
UNION ALL SELECT 'generation_asset', count(*), count(*) FILTER (WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT * FROM a)) FROM generation_asset
UNION ALL SELECT 'storage_asset', count(*), count(*) FILTER (WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT * FROM a)) FROM storage_asset
UNION ALL SELECT 'telemetry', count(*), 0 FROM telemetry
UNION ALL SELECT 'prosumer_account', count(*), count(*) FILTER (WHERE grid_node_id IS NOT NULL AND grid_node_id NOT IN (SELECT * FROM n)) FROM prosumer_account
UNION ALL SELECT 'prosumer_asset', count(*), count(*) FILTER (WHERE (asset_id IS NOT NULL AND asset_id NOT IN (SELECT * FROM a))
    OR (prosumer_id IS NOT NULL AND prosumer_id NOT IN (SELECT * FROM p))) FROM prosumer_asset
UNION ALL SELECT 'energy_transaction', count(*), count(*) FILTER (WHERE (asset_id IS NOT NULL AND asset_id NOT IN (SELECT * FROM a))
    OR (prosumer_id IS NOT NULL AND prosumer_id NOT IN (SELECT * FROM p))) FROM energy_transaction
UNION ALL SELECT 'grid_event', count(*), count(*) FILTER (WHERE (asset_id IS NOT NULL AND asset_id NOT IN (SELECT * FROM a))
    OR (node_id IS NOT NULL AND node_id NOT IN (SELECT * FROM n))) FROM grid_event
