-- Runs of events at one place (node, else asset) with at most an hour between neighbours.
WITH e AS (
  SELECT *, CASE WHEN node_id IS NULL THEN asset_id END AS place_asset FROM grid_event WHERE event_ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS is_new FROM e
  WINDOW w AS (PARTITION BY node_id, place_asset ORDER BY event_ts, event_id)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY node_id, place_asset ORDER BY event_ts, event_id) AS incident FROM marked
)
SELECT node_id, place_asset AS asset_id, min(event_ts) AS started_ts, max(event_ts) AS last_ts, count(*) AS events,
       count(*) FILTER (resolved_ts IS NULL) AS open_events, list_sort(list(DISTINCT event_type)) AS event_types,
       CASE WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL' WHEN bool_or(severity = 'WARNING') THEN 'WARNING'
            WHEN bool_or(severity = 'INFO') THEN 'INFO' END AS worst_severity
FROM numbered GROUP BY node_id, place_asset, incident
