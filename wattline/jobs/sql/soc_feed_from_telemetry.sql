-- Charge snapshots of valid battery readings as a charge change feed.
SELECT reading_id AS seq, asset_id, ts, soc_snapshot AS new_soc
FROM telemetry
WHERE asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
  AND soc_snapshot IS NOT NULL AND asset_id IN (SELECT asset_id FROM storage_asset WHERE asset_id IS NOT NULL)
