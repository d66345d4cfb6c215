-- Readings breaking a NOT NULL or range rule, with the broken rules in order.
SELECT reading_id, reasons FROM (
  SELECT reading_id, list_filter([
    CASE WHEN asset_id IS NULL THEN 'ASSET_ID_NULL' END,
    CASE WHEN ts IS NULL THEN 'TS_NULL' END,
    CASE WHEN voltage IS NULL THEN 'VOLTAGE_NULL' END,
    CASE WHEN frequency_hz IS NULL THEN 'FREQUENCY_NULL' END,
    CASE WHEN voltage IS NOT NULL AND voltage NOT BETWEEN 190 AND 250 THEN 'VOLTAGE_RANGE' END,
    CASE WHEN frequency_hz IS NOT NULL AND frequency_hz NOT BETWEEN 45 AND 55 THEN 'FREQUENCY_RANGE' END
  ], lambda x: x IS NOT NULL) AS reasons FROM telemetry
) WHERE len(reasons) > 0
