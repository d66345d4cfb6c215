-- BATTERY_FULL when an accepted charge change rises to 95 % or above from below 95 %.
WITH c AS (
  SELECT c.seq, c.asset_id, c.ts, c.new_soc, s.current_soc AS snap
  FROM soc_change c JOIN storage_asset s USING (asset_id) WHERE c.new_soc BETWEEN 0 AND 100
), o AS (SELECT *, coalesce(lag(new_soc) OVER (PARTITION BY asset_id ORDER BY seq), snap) AS old_soc FROM c)
SELECT seq AS source_id, 'BATTERY_FULL' AS event_type, asset_id, CAST(NULL AS BIGINT) AS node_id, 'INFO' AS severity,
  old_soc, new_soc, ts AS event_ts
FROM o WHERE new_soc >= 95 AND old_soc < 95
