-- Node statuses after the monitor: STRESSED from 85 % load, else NORMAL; NULL, BLACKOUT, MAINTENANCE stay.
SELECT node_id, node_status AS old_status,
  CASE WHEN node_status IS NULL OR node_status IN ('BLACKOUT', 'MAINTENANCE') THEN node_status
       WHEN max_load_mw > 0 AND 100 * current_load_mw >= 85 * max_load_mw THEN 'STRESSED'
       WHEN max_load_mw < 0 AND 100 * current_load_mw <= 85 * max_load_mw THEN 'STRESSED'
       ELSE 'NORMAL' END AS new_status
FROM grid_node
