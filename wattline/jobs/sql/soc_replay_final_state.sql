-- Each battery's final charge, change counts, events and status after the whole charge feed.
WITH c AS (
  SELECT c.seq, c.asset_id, c.new_soc, s.current_soc AS snap
  FROM soc_change c JOIN storage_asset s USING (asset_id) WHERE c.new_soc BETWEEN 0 AND 100
), o AS (SELECT *, coalesce(lag(new_soc) OVER (PARTITION BY asset_id ORDER BY seq), snap) AS old_soc FROM c),
acc AS (
  SELECT asset_id, count(*) AS accepted, arg_max(new_soc, seq) AS last_soc,
    count(*) FILTER (WHERE new_soc <= 10 AND old_soc > 10) AS low_events,
    count(*) FILTER (WHERE new_soc >= 95 AND old_soc < 95) AS full_events
  FROM o GROUP BY 1
), rej AS (SELECT asset_id, count(*) AS rejected FROM soc_change WHERE new_soc NOT BETWEEN 0 AND 100 GROUP BY 1)
SELECT s.asset_id, coalesce(acc.last_soc, s.current_soc) AS final_soc, coalesce(acc.accepted, 0) AS accepted,
  coalesce(rej.rejected, 0) AS rejected, coalesce(acc.low_events, 0) AS low_events, coalesce(acc.full_events, 0) AS full_events,
  CASE WHEN coalesce(acc.low_events, 0) > 0 AND a.asset_id IS NOT NULL THEN 'IDLE' ELSE a.asset_status END AS final_status
FROM storage_asset s LEFT JOIN acc USING (asset_id) LEFT JOIN rej USING (asset_id) LEFT JOIN energy_asset a USING (asset_id)
