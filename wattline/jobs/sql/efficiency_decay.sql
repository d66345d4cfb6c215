-- Per generator reading: efficiency, 10-reading mean, gap and flag, in exact integer arithmetic
-- (values scaled by 1000; quotients rounded half away from zero).
WITH r AS (
  SELECT t.reading_id, t.asset_id, a.asset_type, t.ts, t.active_power_kw, g.max_output_kw,
         CAST(t.active_power_kw * 1000 AS HUGEINT) AS p, CAST(g.max_output_kw * 1000 AS HUGEINT) AS rt
  FROM telemetry t JOIN energy_asset a USING (asset_id) JOIN generation_asset g USING (asset_id)
  WHERE t.asset_id IS NOT NULL AND t.ts IS NOT NULL AND t.voltage BETWEEN 190 AND 250
    AND t.frequency_hz BETWEEN 45 AND 55 AND t.active_power_kw IS NOT NULL
), w AS (
  SELECT *, sum(p) OVER win AS s, count(*) OVER win AS c
  FROM r WINDOW win AS (PARTITION BY asset_id ORDER BY ts, reading_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), q AS (
  SELECT *, p * 10000 AS a1, rt AS b1, s * 10000 AS a2, c * rt AS b2, (p * c - s) * 10000 AS a3 FROM w
)
SELECT reading_id, asset_id, asset_type, ts, active_power_kw, max_output_kw,
  CASE WHEN rt = 0 THEN NULL ELSE CAST(CAST(sign(a1) * sign(b1) * ((2 * abs(a1) + abs(b1)) // (2 * abs(b1))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS efficiency_pct,
  CASE WHEN rt = 0 THEN NULL ELSE CAST(CAST(sign(a2) * sign(b2) * ((2 * abs(a2) + abs(b2)) // (2 * abs(b2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS rolling_avg_eff_10,
  CASE WHEN rt = 0 THEN NULL ELSE CAST(CAST(sign(a3) * sign(b2) * ((2 * abs(a3) + abs(b2)) // (2 * abs(b2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS efficiency_delta,
  CASE WHEN rt > 0 AND 10 * p * c < 10 * s - c * rt THEN 'ANOMALY'
       WHEN rt < 0 AND 10 * p * c > 10 * s - c * rt THEN 'ANOMALY' ELSE 'NORMAL' END AS efficiency_flag
FROM q
