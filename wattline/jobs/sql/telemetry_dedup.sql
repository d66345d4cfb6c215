-- First arrival of each set of readings equal in every field but reading_id (NULL equals NULL).
SELECT min(reading_id) AS reading_id, asset_id, ts, voltage, frequency_hz, temperature_c, active_power_kw,
  reactive_power_kvar, soc_snapshot, count(*) AS copies
FROM telemetry
GROUP BY asset_id, ts, voltage, frequency_hz, temperature_c, active_power_kw, reactive_power_kvar, soc_snapshot
