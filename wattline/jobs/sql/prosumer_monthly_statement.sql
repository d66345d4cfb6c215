-- Per prosumer and month: energy and values sold and bought, and the net.
WITH t AS (
  SELECT DISTINCT e.* FROM energy_transaction e JOIN prosumer_account a USING (prosumer_id)
  WHERE txn_status = 'COMMITTED' AND energy_kwh > 0
)
SELECT prosumer_id,
  CAST(year(txn_ts AT TIME ZONE 'UTC') * 100 + month(txn_ts AT TIME ZONE 'UTC') AS INTEGER) AS month,
  CAST(coalesce(sum(energy_kwh) FILTER (WHERE txn_type = 'ENERGY_IN'), 0) AS DECIMAL(20,4)) AS kwh_sold,
  CAST(coalesce(sum(energy_kwh) FILTER (WHERE txn_type = 'ENERGY_OUT'), 0) AS DECIMAL(20,4)) AS kwh_bought,
  CAST(coalesce(sum(round(energy_kwh * unit_price, 4)) FILTER (WHERE txn_type = 'ENERGY_IN'), 0) AS DECIMAL(22,4)) AS credits,
  CAST(coalesce(sum(round(energy_kwh * unit_price, 4)) FILTER (WHERE txn_type = 'ENERGY_OUT'), 0) AS DECIMAL(22,4)) AS debits,
  CAST(coalesce(sum(round(energy_kwh * unit_price, 4)) FILTER (WHERE txn_type = 'ENERGY_IN'), 0)
     - coalesce(sum(round(energy_kwh * unit_price, 4)) FILTER (WHERE txn_type = 'ENERGY_OUT'), 0) AS DECIMAL(22,4)) AS net,
  count(*) FILTER (WHERE txn_type NOT IN ('ENERGY_IN', 'ENERGY_OUT')) AS other_rows
FROM t GROUP BY ALL
