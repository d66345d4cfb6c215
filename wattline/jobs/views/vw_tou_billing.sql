-- Time-of-use lines with each prosumer's running daily total, summed within each hour and
-- completed with the totals of the day's earlier hours.
WITH priced AS (
  SELECT *, to_date(txn_ts) AS day, hour(txn_ts) AS txn_hour,
    CASE WHEN hour(txn_ts) BETWEEN 17 AND 21 THEN 'PEAK' WHEN hour(txn_ts) BETWEEN 7 AND 16 THEN 'SHOULDER'
         ELSE 'OFF_PEAK' END AS tou_period,
    CAST(CASE WHEN hour(txn_ts) BETWEEN 17 AND 21 THEN 0.25BD WHEN hour(txn_ts) BETWEEN 7 AND 16 THEN 0.15BD
              ELSE 0.08BD END AS DECIMAL(3,2)) AS tou_price
  FROM (SELECT DISTINCT * FROM {energy_transaction} WHERE txn_status = 'COMMITTED')
), lines AS (
  SELECT priced.*, full_name, energy_kwh * tou_price AS cost FROM priced JOIN {prosumer_account} USING (prosumer_id)
), hours AS (
  SELECT prosumer_id, day, txn_hour, sum(sum(cost)) OVER (
    PARTITION BY prosumer_id, day ORDER BY txn_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM lines GROUP BY prosumer_id, day, txn_hour
), running AS (
  SELECT *, sum(cost) OVER (PARTITION BY prosumer_id, day, txn_hour ORDER BY txn_ts, txn_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS within
  FROM lines
)
SELECT txn_id, prosumer_id, full_name, asset_id, txn_type, energy_kwh, txn_hour, tou_period, tou_price,
  CAST(round(cost, 4) AS DECIMAL(16,4)) AS tou_cost,
  CAST(round(coalesce(earlier + within, earlier, within), 4) AS DECIMAL(22,4)) AS running_daily_total,
  txn_ts, txn_status
FROM running LEFT JOIN hours USING (prosumer_id, day, txn_hour)
