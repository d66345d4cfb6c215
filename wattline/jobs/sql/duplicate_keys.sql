-- Key values held by two or more rows, including e-mails equal up to case and trailing spaces.
WITH k AS (
  SELECT 'grid_node' AS table_name, 'node_id' AS key_name, CAST(node_id AS VARCHAR) AS key_value FROM grid_node WHERE node_id IS NOT NULL
  UNION ALL SELECT 'energy_asset', 'asset_id', CAST(asset_id AS VARCHAR) FROM energy_asset WHERE asset_id IS NOT NULL
  UNION ALL SELECT 'generation_asset', 'asset_id', CAST(asset_id AS VARCHAR) FROM generation_asset WHERE asset_id IS NOT NULL
  UNION ALL SELECT 'storage_asset', 'asset_id', CAST(asset_id AS VARCHAR) FROM storage_asset WHERE asset_id IS NOT NULL
  UNION ALL SELECT 'telemetry', 'reading_id', CAST(reading_id AS VARCHAR) FROM telemetry WHERE reading_id IS NOT NULL
  UNION ALL SELECT 'prosumer_account', 'prosumer_id', CAST(prosumer_id AS VARCHAR) FROM prosumer_account WHERE prosumer_id IS NOT NULL
  UNION ALL SELECT 'energy_transaction', 'txn_id', CAST(txn_id AS VARCHAR) FROM energy_transaction WHERE txn_id IS NOT NULL
  UNION ALL SELECT 'grid_event', 'event_id', CAST(event_id AS VARCHAR) FROM grid_event WHERE event_id IS NOT NULL
  UNION ALL SELECT 'prosumer_asset', 'prosumer_id,asset_id', CAST(prosumer_id AS VARCHAR) || ',' || CAST(asset_id AS VARCHAR)
            FROM prosumer_asset WHERE prosumer_id IS NOT NULL AND asset_id IS NOT NULL
  UNION ALL SELECT 'prosumer_account', 'email', lower(rtrim(email, ' ')) FROM prosumer_account WHERE email IS NOT NULL
)
SELECT table_name, key_name, key_value, count(*) AS copies FROM k GROUP BY ALL HAVING count(*) > 1
