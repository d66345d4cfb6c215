-- Events open at 2026-02-08 23:58 UTC per node and severity.
SELECT node_id, severity, count(*) AS open_events, min(event_ts) AS oldest_event_ts,
  count(*) FILTER (WHERE event_type = 'BLACKOUT') AS blackouts
FROM grid_event
WHERE event_ts IS NOT NULL AND event_ts <= TIMESTAMPTZ '2026-02-08 23:58:00+00'
  AND (resolved_ts IS NULL OR resolved_ts > TIMESTAMPTZ '2026-02-08 23:58:00+00')
GROUP BY node_id, severity
