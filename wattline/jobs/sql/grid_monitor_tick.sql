-- One monitor run at 2026-02-08 23:58 UTC: its OVERLOAD events.
WITH n AS (
  SELECT *, CAST(current_load_mw * 1000 AS HUGEINT) AS l, CAST(max_load_mw * 1000 AS HUGEINT) AS m FROM grid_node
), f AS (
  SELECT *,
    CASE WHEN m > 0 THEN 100 * l >= 85 * m WHEN m < 0 THEN 100 * l <= 85 * m END AS stressed,
    CASE WHEN m > 0 THEN 100 * l >= 95 * m WHEN m < 0 THEN 100 * l <= 95 * m END AS critical,
    sign(l * 1000) * sign(m) * ((2 * abs(l * 1000) + abs(m)) // (2 * abs(m))) AS pct10
  FROM n WHERE m <> 0 AND l IS NOT NULL
)
SELECT node_id AS source_id, 'OVERLOAD' AS event_type, node_id, CAST(NULL AS BIGINT) AS asset_id,
  CASE WHEN critical THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
  TIMESTAMPTZ '2026-02-08 23:58:00+00' AS event_ts, CAST(NULL AS TIMESTAMPTZ) AS resolved_ts,
  'Node ' || CAST(node_id AS VARCHAR) || ' at ' || CAST(CAST(CAST(pct10 AS DECIMAL(18,0)) * 0.1 AS DECIMAL(12,1)) AS VARCHAR)
    || '% load (' || CAST(current_load_mw AS VARCHAR) || ' of ' || CAST(max_load_mw AS VARCHAR) || ' MW)' AS description,
  'EVENT_SCHEDULER' AS triggered_by
FROM f WHERE stressed AND node_status IS NOT NULL AND node_status <> 'BLACKOUT'
