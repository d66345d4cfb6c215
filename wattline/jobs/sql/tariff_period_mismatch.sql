-- Committed postings whose stored tariff period differs from the one implied by the UTC hour.
WITH t AS (SELECT DISTINCT * FROM energy_transaction WHERE txn_status = 'COMMITTED'),
d AS (
  SELECT *, CASE WHEN hour(txn_ts AT TIME ZONE 'UTC') BETWEEN 17 AND 21 THEN 'PEAK'
                 WHEN hour(txn_ts AT TIME ZONE 'UTC') BETWEEN 7 AND 16 THEN 'SHOULDER' ELSE 'OFF_PEAK' END AS derived_period
  FROM t
)
SELECT txn_id, tariff_period AS stored_period, derived_period, unit_price, txn_ts
FROM d WHERE tariff_period IS DISTINCT FROM derived_period
