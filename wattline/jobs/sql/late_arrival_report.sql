-- Per asset: readings that arrived more than 60 s behind a newer, earlier-arrived reading.
WITH r AS (
  SELECT asset_id, reading_id, epoch_us(ts) AS us,
    max(epoch_us(ts)) OVER (PARTITION BY asset_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM telemetry WHERE ts IS NOT NULL
)
SELECT asset_id, count(*) AS readings,
  count(*) FILTER (WHERE prior_max - us > 60000000) AS late,
  CAST(max(prior_max - us) FILTER (WHERE prior_max - us > 60000000) // 1000000 AS BIGINT) AS max_lag_seconds
FROM r GROUP BY asset_id
HAVING count(*) FILTER (WHERE prior_max - us > 60000000) > 0
