-- New reading-rule events numbered above the largest event id, by event time, source and declared type order.
WITH r AS (
  SELECT t.reading_id, t.ts, t.voltage, t.frequency_hz, n.current_load_mw
  FROM telemetry t LEFT JOIN energy_asset a USING (asset_id) LEFT JOIN grid_node n ON n.node_id = a.grid_node_id
  WHERE t.asset_id IS NOT NULL AND t.ts IS NOT NULL AND t.voltage BETWEEN 190 AND 250 AND t.frequency_hz BETWEEN 45 AND 55
), e AS (
  SELECT reading_id AS source_id, ts, 'LOAD_BALANCE' AS event_type, 7 AS pos FROM r WHERE voltage < 210 AND current_load_mw > 0
  UNION ALL SELECT reading_id, ts, 'VOLTAGE_SAG', 3 FROM r WHERE voltage > 245
  UNION ALL SELECT reading_id, ts, 'FREQ_DEVIATION', 4 FROM r WHERE frequency_hz < 49.5 OR frequency_hz > 50.5
)
SELECT source_id, event_type,
  (SELECT max(event_id) FROM grid_event) + row_number() OVER (ORDER BY ts, source_id, pos) AS event_id
FROM e
