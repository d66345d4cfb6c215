-- Node snapshot after the load feed up to 2026-02-09 00:00 UTC (greatest seq wins).
WITH w AS (
  SELECT node_id, arg_max(current_load_mw, seq) AS v, max(seq) AS last_seq FROM load_change
  WHERE ts <= TIMESTAMPTZ '2026-02-09 00:00:00+00' AND current_load_mw >= 0 GROUP BY node_id
)
SELECT n.node_id, n.node_name, n.node_type, n.lon, n.lat, n.service_radius_km, n.max_load_mw,
  coalesce(w.v, n.current_load_mw) AS current_load_mw, n.node_status, w.last_seq
FROM grid_node n LEFT JOIN w USING (node_id)
