-- Energy measured and sold per generator and day, in integers: power in watts times microseconds held.
-- One ten-thousandth of a kWh is 360,000,000 of these units; results are rounded half away from zero.
WITH r AS (
  SELECT asset_id, ts, CAST(active_power_kw * 1000 AS HUGEINT) AS watts,
         lead(ts) OVER (PARTITION BY asset_id ORDER BY ts, reading_id) AS next_ts
  FROM telemetry
  WHERE asset_id IN (SELECT asset_id FROM generation_asset) AND ts IS NOT NULL AND active_power_kw IS NOT NULL
    AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
), m AS (
  SELECT asset_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         sum(watts * least(coalesce(epoch_us(next_ts) - epoch_us(ts), 300000000), 300000000))::HUGEINT AS units
  FROM r GROUP BY ALL
), t AS (
  SELECT DISTINCT txn_id, asset_id, txn_ts, energy_kwh FROM energy_transaction
  WHERE txn_type = 'ENERGY_IN' AND txn_status = 'COMMITTED' AND asset_id IN (SELECT asset_id FROM generation_asset)
), s AS (
  SELECT asset_id, CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(energy_kwh) AS kwh,
         CAST(sum(energy_kwh) * 10000 AS HUGEINT) * 360000000 AS units
  FROM t GROUP BY ALL
), j AS (
  SELECT asset_id, day, coalesce(m.units, 0) AS a, coalesce(s.kwh, 0) AS kwh, coalesce(m.units, 0) - coalesce(s.units, 0) AS d
  FROM m FULL JOIN s USING (asset_id, day)
)
SELECT asset_id, day,
  CAST(CAST(sign(a) * ((2 * abs(a) + 360000000) // 720000000) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(20,4)) AS measured_kwh,
  CAST(kwh AS DECIMAL(20,4)) AS sold_kwh,
  CAST(CAST(sign(d) * ((2 * abs(d) + 360000000) // 720000000) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(20,4)) AS difference_kwh
FROM j
