-- Per node and UTC day: counts of reading-rule events by type.
WITH r AS (
  SELECT t.ts, t.voltage, t.frequency_hz, a.grid_node_id AS node_id, n.current_load_mw
  FROM telemetry t LEFT JOIN energy_asset a USING (asset_id) LEFT JOIN grid_node n ON n.node_id = a.grid_node_id
  WHERE t.asset_id IS NOT NULL AND t.ts IS NOT NULL AND t.voltage BETWEEN 190 AND 250 AND t.frequency_hz BETWEEN 45 AND 55
), e AS (
  SELECT node_id, ts, 'LOAD_BALANCE' AS et FROM r WHERE voltage < 210 AND current_load_mw > 0
  UNION ALL SELECT node_id, ts, 'VOLTAGE_SAG' FROM r WHERE voltage > 245
  UNION ALL SELECT node_id, ts, 'FREQ_DEVIATION' FROM r WHERE frequency_hz < 49.5 OR frequency_hz > 50.5
)
SELECT node_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) FILTER (WHERE et = 'LOAD_BALANCE') AS load_balance,
  count(*) FILTER (WHERE et = 'VOLTAGE_SAG') AS voltage_sag,
  count(*) FILTER (WHERE et = 'FREQ_DEVIATION') AS freq_deviation,
  count(*) AS total
FROM e GROUP BY ALL
