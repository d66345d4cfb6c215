-- Per asset and UTC hour: counts and voltage, frequency, temperature and power statistics of valid readings.
WITH r AS (
  SELECT asset_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hr, voltage, frequency_hz, temperature_c, active_power_kw
  FROM telemetry
  WHERE asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
), g AS (
  SELECT asset_id, hr, count(*) AS readings, min(voltage) AS min_voltage, max(voltage) AS max_voltage,
    sum(CAST(voltage * 1000 AS HUGEINT)) AS sv, sum(CAST(frequency_hz * 1000 AS HUGEINT)) AS sf,
    max(temperature_c) AS max_temperature_c, sum(CAST(active_power_kw * 1000 AS HUGEINT)) AS sp,
    count(active_power_kw) AS np
  FROM r GROUP BY ALL
)
SELECT asset_id, timezone('UTC', hr) AS hour, readings, min_voltage, max_voltage,
  CAST(CAST(sign(sv) * ((2 * abs(sv) + readings) // (2 * readings)) AS DECIMAL(24,0)) * 0.001 AS DECIMAL(7,3)) AS avg_voltage,
  CAST(CAST(sign(sf) * ((2 * abs(sf) + readings) // (2 * readings)) AS DECIMAL(24,0)) * 0.001 AS DECIMAL(6,3)) AS avg_frequency_hz,
  max_temperature_c,
  CASE WHEN np > 0 THEN CAST(CAST(sign(sp) * ((2 * abs(sp) + np) // (2 * np)) AS DECIMAL(24,0)) * 0.001 AS DECIMAL(10,3)) END AS avg_active_power_kw
FROM g
