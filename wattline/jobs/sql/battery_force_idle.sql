-- Batteries with a low-charge event, set IDLE.
WITH c AS (
  SELECT c.seq, c.asset_id, c.new_soc, s.current_soc AS snap
  FROM soc_change c JOIN storage_asset s USING (asset_id) WHERE c.new_soc BETWEEN 0 AND 100
), o AS (SELECT *, coalesce(lag(new_soc) OVER (PARTITION BY asset_id ORDER BY seq), snap) AS old_soc FROM c),
low AS (SELECT asset_id, count(*) AS low_events FROM o WHERE new_soc <= 10 AND old_soc > 10 GROUP BY 1)
SELECT a.asset_id, a.asset_status AS old_status, 'IDLE' AS new_status, low.low_events
FROM energy_asset a JOIN low USING (asset_id)
