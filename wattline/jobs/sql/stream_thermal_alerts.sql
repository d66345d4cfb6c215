-- Streamed thermal alerts: the spike and over-temperature rows over all readings.
SELECT reading_id, asset_id, ts, thermal_flag FROM (
WITH r AS (
  SELECT reading_id, asset_id, ts, temperature_c FROM telemetry
  WHERE asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250
    AND frequency_hz BETWEEN 45 AND 55 AND temperature_c IS NOT NULL
), n AS (
  SELECT *, lag(temperature_c) OVER w AS prev_temp, lead(temperature_c) OVER w AS next_temp,
         lag(ts) OVER w AS prev_ts
  FROM r WINDOW w AS (PARTITION BY asset_id ORDER BY ts, reading_id)
), d AS (
  SELECT *, CAST((epoch_us(ts) - epoch_us(prev_ts)) // 1000000 AS BIGINT) AS secs_since_prev,
         CAST(temperature_c - prev_temp AS DECIMAL(7,2)) AS temp_delta_c FROM n
)
SELECT reading_id, asset_id, ts, temperature_c, prev_temp, next_temp, secs_since_prev, temp_delta_c,
  CASE WHEN temp_delta_c > 5 AND secs_since_prev <= 60 THEN 'THERMAL_SPIKE'
       WHEN temperature_c > 80 THEN 'OVER_TEMP' ELSE 'NORMAL' END AS thermal_flag
FROM d
) e WHERE thermal_flag <> 'NORMAL'
