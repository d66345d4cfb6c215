-- Battery charge and node load before and after applying the feeds up to 2026-02-09 00:00 UTC.
WITH s AS (
  SELECT asset_id, arg_max(new_soc, seq) AS v, max(seq) AS last_seq FROM soc_change
  WHERE ts <= TIMESTAMPTZ '2026-02-09 00:00:00+00' AND new_soc BETWEEN 0 AND 100 GROUP BY asset_id
), l AS (
  SELECT node_id, arg_max(current_load_mw, seq) AS v, max(seq) AS last_seq FROM load_change
  WHERE ts <= TIMESTAMPTZ '2026-02-09 00:00:00+00' AND current_load_mw >= 0 GROUP BY node_id
)
SELECT 'BATTERY' AS entity, b.asset_id AS entity_id, CAST(b.current_soc AS DECIMAL(10,3)) AS value_before,
  CAST(coalesce(s.v, b.current_soc) AS DECIMAL(10,3)) AS value_after, s.last_seq
FROM storage_asset b LEFT JOIN s USING (asset_id)
UNION ALL
SELECT 'NODE', n.node_id, CAST(n.current_load_mw AS DECIMAL(10,3)), CAST(coalesce(l.v, n.current_load_mw) AS DECIMAL(10,3)), l.last_seq
FROM grid_node n LEFT JOIN l USING (node_id)
