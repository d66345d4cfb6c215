-- Per UTC month of valid readings: count, distinct assets and time span.
SELECT CAST(year(ts AT TIME ZONE 'UTC') * 100 + month(ts AT TIME ZONE 'UTC') AS INTEGER) AS ym,
  count(*) AS readings, count(DISTINCT asset_id) AS assets, min(ts) AS min_ts, max(ts) AS max_ts
FROM telemetry WHERE reading_id IS NOT NULL AND asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55 GROUP BY 1
