-- Row count of every table.
SELECT 'grid_node' AS table_name, count(*) AS row_count FROM grid_node
UNION ALL SELECT 'energy_asset', count(*) FROM energy_asset
UNION ALL SELECT 'generation_asset', count(*) FROM generation_asset
UNION ALL SELECT 'storage_asset', count(*) FROM storage_asset
UNION ALL SELECT 'telemetry', count(*) FROM telemetry
UNION ALL SELECT 'prosumer_account', count(*) FROM prosumer_account
UNION ALL SELECT 'prosumer_asset', count(*) FROM prosumer_asset
UNION ALL SELECT 'energy_transaction', count(*) FROM energy_transaction
UNION ALL SELECT 'grid_event', count(*) FROM grid_event
UNION ALL SELECT 'soc_change', count(*) FROM soc_change
UNION ALL SELECT 'load_change', count(*) FROM load_change
UNION ALL SELECT 'blackout_incident', count(*) FROM blackout_incident
