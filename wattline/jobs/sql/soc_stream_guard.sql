-- Low and full charge events of the streamed charge changes (per battery in seq order).
WITH c AS (
  SELECT c.seq, c.asset_id, c.ts, c.new_soc, s.current_soc AS snap
  FROM soc_change c JOIN storage_asset s USING (asset_id) WHERE c.new_soc BETWEEN 0 AND 100
), o AS (SELECT *, coalesce(lag(new_soc) OVER (PARTITION BY asset_id ORDER BY seq), snap) AS old_soc FROM c)
SELECT seq AS source_id, 'BATTERY_LOW' AS event_type, asset_id, old_soc, new_soc, 'CRITICAL' AS severity, ts AS event_ts
FROM o WHERE new_soc <= 10 AND old_soc > 10
UNION ALL
SELECT seq, 'BATTERY_FULL', asset_id, old_soc, new_soc, 'INFO', ts FROM o WHERE new_soc >= 95 AND old_soc < 95
