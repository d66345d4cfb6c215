-- Per event type: resolution durations (whole seconds), open and inconsistent counts.
WITH e AS (
  SELECT event_type, resolved_ts, event_ts,
    CASE WHEN resolved_ts >= event_ts THEN (epoch_us(resolved_ts) - epoch_us(event_ts)) // 1000000 END AS d
  FROM grid_event WHERE event_ts IS NOT NULL
), ranked AS (
  SELECT event_type, d, row_number() OVER (PARTITION BY event_type ORDER BY d) AS rn,
         count(*) OVER (PARTITION BY event_type) AS n
  FROM e WHERE d IS NOT NULL
), med AS (SELECT event_type, d AS median_seconds FROM ranked WHERE rn = (n + 1) // 2)
SELECT event_type,
  count(*) FILTER (WHERE resolved_ts >= event_ts) AS resolved,
  count(*) FILTER (WHERE resolved_ts IS NULL) AS open,
  count(*) FILTER (WHERE resolved_ts < event_ts) AS inconsistent,
  avg(d) AS mean_seconds, any_value(m.median_seconds) AS median_seconds, CAST(max(d) AS BIGINT) AS max_seconds
FROM e LEFT JOIN med m USING (event_type)
GROUP BY event_type
