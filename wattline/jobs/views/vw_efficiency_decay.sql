-- Generator readings against their 10-reading mean. Windows run per asset and hour; the nine
-- readings before an hour are carried into it, so a busy asset is spread over many tasks.
WITH readings AS (
  SELECT reading_id, asset_id, ts, active_power_kw, date_trunc('HOUR', ts) AS slice
  FROM {telemetry}
  WHERE reading_id IS NOT NULL AND asset_id IS NOT NULL AND ts IS NOT NULL AND active_power_kw IS NOT NULL
    AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
), tails AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, slice ORDER BY ts DESC, reading_id DESC) AS from_end FROM readings
  ) WHERE from_end <= 9
), starts AS (
  SELECT asset_id, slice, lag(slice) OVER (PARTITION BY asset_id ORDER BY ts, reading_id) AS slice_before,
    collect_list(struct(ts, reading_id, active_power_kw)) OVER (
      PARTITION BY asset_id ORDER BY ts, reading_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS earlier
  FROM tails
), sliced AS (
  SELECT asset_id, slice, ts, reading_id, active_power_kw, true AS own FROM readings
  UNION ALL
  SELECT asset_id, slice, carried.ts, carried.reading_id, carried.active_power_kw, false
  FROM starts LATERAL VIEW explode(earlier) edge AS carried WHERE slice_before <> slice
), sums AS (
  SELECT *, CAST(sum(active_power_kw) OVER last_ten AS DECIMAL(12,3)) AS total,
    CAST(count(*) OVER last_ten AS DECIMAL(2,0)) AS n
  FROM sliced
  WINDOW last_ten AS (PARTITION BY asset_id, slice ORDER BY ts, reading_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT reading_id, asset_id, asset_type, ts, active_power_kw, max_output_kw,
  CAST(round(try_divide(active_power_kw * 100, max_output_kw), 2) AS DECIMAL(12,2)) AS efficiency_pct,
  CAST(round(try_divide(total * 100, n * max_output_kw), 2) AS DECIMAL(12,2)) AS rolling_avg_eff_10,
  CAST(round(try_divide((active_power_kw * n - total) * 100, n * max_output_kw), 2) AS DECIMAL(12,2)) AS efficiency_delta,
  CASE WHEN max_output_kw > 0 AND 10 * active_power_kw * n < 10 * total - n * max_output_kw THEN 'ANOMALY'
       WHEN max_output_kw < 0 AND 10 * active_power_kw * n > 10 * total - n * max_output_kw THEN 'ANOMALY'
       ELSE 'NORMAL' END AS efficiency_flag
FROM sums JOIN {energy_asset} USING (asset_id) JOIN {generation_asset} USING (asset_id)
WHERE own
