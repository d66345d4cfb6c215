-- Readings with their neighbours' temperatures. Windows run per asset and hour; the first and the
-- last reading of an hour are also sent to the asset's hours next to it.
WITH readings AS (
  SELECT reading_id, asset_id, ts, temperature_c, date_trunc('HOUR', ts) AS slice
  FROM {telemetry}
  WHERE reading_id IS NOT NULL AND asset_id IS NOT NULL AND ts IS NOT NULL AND temperature_c IS NOT NULL
    AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
), edges AS (
  SELECT *, array(lag(slice) OVER per_asset, lead(slice) OVER per_asset) AS neighbours
  FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, slice ORDER BY ts, reading_id) AS from_start,
      row_number() OVER (PARTITION BY asset_id, slice ORDER BY ts DESC, reading_id DESC) AS from_end
    FROM readings
  ) WHERE from_start = 1 OR from_end = 1
  WINDOW per_asset AS (PARTITION BY asset_id ORDER BY ts, reading_id)
), sliced AS (
  SELECT reading_id, asset_id, ts, temperature_c, slice, true AS own FROM readings
  UNION ALL
  SELECT reading_id, asset_id, ts, temperature_c, neighbour, false
  FROM edges LATERAL VIEW explode(neighbours) near AS neighbour WHERE neighbour <> slice
), compared AS (
  SELECT *, lag(temperature_c) OVER near AS prev_temp, lead(temperature_c) OVER near AS next_temp,
    timestampdiff(SECOND, lag(ts) OVER near, ts) AS secs_since_prev,
    CAST(temperature_c - lag(temperature_c) OVER near AS DECIMAL(7,2)) AS temp_delta_c
  FROM sliced WINDOW near AS (PARTITION BY asset_id, slice ORDER BY ts, reading_id)
)
SELECT reading_id, asset_id, ts, temperature_c, prev_temp, next_temp, secs_since_prev, temp_delta_c,
  CASE WHEN temp_delta_c > 5 AND secs_since_prev <= 60 THEN 'THERMAL_SPIKE'
       WHEN temperature_c > 80 THEN 'OVER_TEMP' ELSE 'NORMAL' END AS thermal_flag
FROM compared WHERE own
