-- Open non-blackout events older than one hour at 2026-02-08 23:58:00 UTC.
SELECT event_id, event_type, event_ts, TIMESTAMPTZ '2026-02-08 23:58:00+00' AS resolved_ts
FROM grid_event
WHERE resolved_ts IS NULL AND event_ts IS NOT NULL
  AND event_ts < TIMESTAMPTZ '2026-02-08 22:58:00+00' AND event_type <> 'BLACKOUT'
