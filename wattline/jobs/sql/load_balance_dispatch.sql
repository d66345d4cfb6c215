-- For every node with a load-balance event, its three lowest-id eligible batteries set DISCHARGING.
WITH hit AS (
  SELECT DISTINCT a.grid_node_id AS node_id
  FROM telemetry t JOIN energy_asset a USING (asset_id) JOIN grid_node n ON n.node_id = a.grid_node_id
  WHERE t.asset_id IS NOT NULL AND t.ts IS NOT NULL AND t.voltage BETWEEN 190 AND 250 AND t.frequency_hz BETWEEN 45 AND 55
    AND t.voltage < 210 AND n.current_load_mw > 0
), cand AS (
  SELECT a.grid_node_id AS node_id, a.asset_id, a.asset_status AS old_status,
    row_number() OVER (PARTITION BY a.grid_node_id ORDER BY a.asset_id) AS rk
  FROM energy_asset a
  WHERE a.asset_status IS NOT NULL AND a.asset_status NOT IN ('FAULT', 'MAINTENANCE')
    AND a.grid_node_id IN (SELECT node_id FROM hit)
    AND a.asset_id IN (SELECT asset_id FROM storage_asset WHERE current_soc > 20)
)
SELECT node_id, asset_id, old_status, 'DISCHARGING' AS new_status FROM cand WHERE rk <= 3
