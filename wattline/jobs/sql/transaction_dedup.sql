-- One row per txn_id with the number of deliveries.
SELECT txn_id, any_value(prosumer_id) AS prosumer_id, any_value(asset_id) AS asset_id, any_value(txn_type) AS txn_type,
  any_value(energy_kwh) AS energy_kwh, any_value(unit_price) AS unit_price, any_value(tariff_period) AS tariff_period,
  any_value(txn_ts) AS txn_ts, any_value(txn_status) AS txn_status, any_value(reference_id) AS reference_id,
  count(*) AS copies
FROM energy_transaction GROUP BY txn_id
