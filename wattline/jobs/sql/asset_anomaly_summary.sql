-- Per asset: efficiency anomalies, thermal spikes and over-temperature readings, and the latest flagged time.
WITH r AS (
  SELECT t.reading_id, t.asset_id, t.ts, CAST(t.active_power_kw * 1000 AS HUGEINT) AS p, CAST(g.max_output_kw * 1000 AS HUGEINT) AS rt
  FROM telemetry t JOIN energy_asset a USING (asset_id) JOIN generation_asset g USING (asset_id)
  WHERE t.asset_id IS NOT NULL AND t.ts IS NOT NULL AND t.voltage BETWEEN 190 AND 250
    AND t.frequency_hz BETWEEN 45 AND 55 AND t.active_power_kw IS NOT NULL
), w AS (
  SELECT *, sum(p) OVER win AS s, count(*) OVER win AS c
  FROM r WINDOW win AS (PARTITION BY asset_id ORDER BY ts, reading_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), eff AS (
  SELECT asset_id, ts, 'ANOMALY' AS flag FROM w
  WHERE (rt > 0 AND 10 * p * c < 10 * s - c * rt) OR (rt < 0 AND 10 * p * c > 10 * s - c * rt)
), th0 AS (
  SELECT asset_id, ts, temperature_c, lag(temperature_c) OVER w2 AS prev_temp, lag(ts) OVER w2 AS prev_ts
  FROM telemetry
  WHERE asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250
    AND frequency_hz BETWEEN 45 AND 55 AND temperature_c IS NOT NULL
  WINDOW w2 AS (PARTITION BY asset_id ORDER BY ts, reading_id)
), th AS (
  SELECT asset_id, ts,
    CASE WHEN temperature_c - prev_temp > 5 AND (epoch_us(ts) - epoch_us(prev_ts)) // 1000000 <= 60 THEN 'THERMAL_SPIKE'
         WHEN temperature_c > 80 THEN 'OVER_TEMP' END AS flag
  FROM th0
), allf AS (SELECT * FROM eff UNION ALL SELECT * FROM th WHERE flag IS NOT NULL)
SELECT asset_id,
  count(*) FILTER (WHERE flag = 'ANOMALY') AS efficiency_anomalies,
  count(*) FILTER (WHERE flag = 'THERMAL_SPIKE') AS thermal_spikes,
  count(*) FILTER (WHERE flag = 'OVER_TEMP') AS over_temp,
  max(ts) AS last_anomaly_ts
FROM allf GROUP BY asset_id
