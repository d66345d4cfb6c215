-- Valid readings with 2026-01-31 00:00 <= ts < 2026-02-02 00:00 UTC.
SELECT * FROM telemetry WHERE reading_id IS NOT NULL AND asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
  AND ts >= TIMESTAMPTZ '2026-01-31 00:00:00+00' AND ts < TIMESTAMPTZ '2026-02-02 00:00:00+00'
