-- One event type of the reading rules (FREQ_DEVIATION).
SELECT * FROM (
WITH r AS (
  SELECT t.reading_id, t.asset_id, t.ts, t.voltage, t.frequency_hz, a.grid_node_id AS node_id, n.current_load_mw
  FROM telemetry t LEFT JOIN energy_asset a USING (asset_id) LEFT JOIN grid_node n ON n.node_id = a.grid_node_id
  WHERE t.asset_id IS NOT NULL AND t.ts IS NOT NULL AND t.voltage BETWEEN 190 AND 250 AND t.frequency_hz BETWEEN 45 AND 55
)
SELECT reading_id AS source_id, 'LOAD_BALANCE' AS event_type, node_id, asset_id, 'WARNING' AS severity,
  ts AS event_ts, CAST(NULL AS TIMESTAMPTZ) AS resolved_ts,
  'Low voltage ' || CAST(voltage AS VARCHAR) || ' V on node ' || CAST(node_id AS VARCHAR) || ' carrying '
    || CAST(current_load_mw AS VARCHAR) || ' MW; dispatching batteries' AS description, 'TRIGGER' AS triggered_by
FROM r WHERE voltage < 210 AND current_load_mw > 0
UNION ALL
SELECT reading_id, 'VOLTAGE_SAG', node_id, asset_id, 'CRITICAL', ts, NULL,
  'Over-voltage ' || CAST(voltage AS VARCHAR) || ' V at asset ' || CAST(asset_id AS VARCHAR), 'TRIGGER'
FROM r WHERE voltage > 245
UNION ALL
SELECT reading_id, 'FREQ_DEVIATION', node_id, asset_id, 'WARNING', ts, NULL,
  'Frequency deviation ' || CAST(frequency_hz AS VARCHAR) || ' Hz', 'TRIGGER'
FROM r WHERE frequency_hz < 49.5 OR frequency_hz > 50.5
) e WHERE event_type = 'FREQ_DEVIATION'
