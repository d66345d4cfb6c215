-- Time-of-use lines with each prosumer's running daily total.
WITH t AS (
  SELECT DISTINCT e.* FROM energy_transaction e WHERE txn_status = 'COMMITTED'
), p AS (
  SELECT t.*, a.full_name, CAST(hour(t.txn_ts AT TIME ZONE 'UTC') AS INTEGER) AS txn_hour
  FROM t JOIN prosumer_account a USING (prosumer_id)
), c AS (
  SELECT *,
    CASE WHEN txn_hour BETWEEN 17 AND 21 THEN 'PEAK' WHEN txn_hour BETWEEN 7 AND 16 THEN 'SHOULDER' ELSE 'OFF_PEAK' END AS tou_period,
    CAST(CASE WHEN txn_hour BETWEEN 17 AND 21 THEN 0.25 WHEN txn_hour BETWEEN 7 AND 16 THEN 0.15 ELSE 0.08 END AS DECIMAL(3,2)) AS tou_price
  FROM p
)
SELECT txn_id, prosumer_id, full_name, asset_id, txn_type, energy_kwh, txn_hour, tou_period, tou_price,
  CAST(round(energy_kwh * tou_price, 4) AS DECIMAL(16,4)) AS tou_cost,
  CAST(round(sum(energy_kwh * tou_price) OVER (
      PARTITION BY prosumer_id, CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) ORDER BY txn_ts, txn_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 4) AS DECIMAL(22,4)) AS running_daily_total,
  txn_ts, txn_status
FROM c
