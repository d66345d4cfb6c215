-- The month store: every valid reading once, unchanged, with its UTC month key.
SELECT *, CAST(year(ts AT TIME ZONE 'UTC') * 100 + month(ts AT TIME ZONE 'UTC') AS INTEGER) AS ym
FROM telemetry WHERE reading_id IS NOT NULL AND asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
