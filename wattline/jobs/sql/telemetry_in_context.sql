-- Valid readings with the node load, battery charge and number of open node events at their time.
WITH r AS (
  SELECT t.reading_id, t.asset_id, t.ts, a.grid_node_id AS node_id
  FROM telemetry t LEFT JOIN energy_asset a USING (asset_id)
  WHERE t.asset_id IS NOT NULL AND t.ts IS NOT NULL AND t.voltage BETWEEN 190 AND 250 AND t.frequency_hz BETWEEN 45 AND 55
), l AS (
  SELECT reading_id, max_by(c.current_load_mw, c.seq) AS mw
  FROM r JOIN load_change c ON c.node_id = r.node_id AND c.ts <= r.ts WHERE c.current_load_mw >= 0 GROUP BY 1
), s AS (
  SELECT reading_id, max_by(c.new_soc, c.seq) AS soc
  FROM r JOIN soc_change c ON c.asset_id = r.asset_id AND c.ts <= r.ts WHERE c.new_soc BETWEEN 0 AND 100 GROUP BY 1
), e AS (
  SELECT reading_id, count(*) AS n
  FROM r JOIN grid_event g ON g.node_id = r.node_id AND g.event_ts <= r.ts AND (g.resolved_ts IS NULL OR g.resolved_ts > r.ts) GROUP BY 1
)
SELECT r.reading_id, r.asset_id, r.ts, r.node_id,
  CASE WHEN n.node_id IS NOT NULL THEN coalesce(l.mw, n.current_load_mw) END AS node_load_mw,
  CASE WHEN b.asset_id IS NOT NULL THEN coalesce(s.soc, b.current_soc) END AS battery_soc, coalesce(e.n, 0) AS open_events
FROM r LEFT JOIN l USING (reading_id) LEFT JOIN s USING (reading_id) LEFT JOIN e USING (reading_id)
  LEFT JOIN grid_node n ON n.node_id = r.node_id LEFT JOIN storage_asset b ON b.asset_id = r.asset_id
