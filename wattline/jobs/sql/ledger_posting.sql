-- Unique postings with positive energy and known prosumer and asset, COMMITTED with gross amounts.
WITH t AS (SELECT DISTINCT * FROM energy_transaction)
SELECT txn_id, prosumer_id, asset_id, txn_type, energy_kwh, unit_price,
  CAST(round(energy_kwh * unit_price, 4) AS DECIMAL(12,4)) AS gross_amount, tariff_period, txn_ts,
  'COMMITTED' AS txn_status, reference_id
FROM t WHERE energy_kwh > 0
  AND prosumer_id IN (SELECT prosumer_id FROM prosumer_account WHERE prosumer_id IS NOT NULL)
  AND asset_id IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL)
