()
RETURNS TABLE (node_id BIGINT, node_name STRING, node_status STRING, load_pct DECIMAL(12,1), avg_battery_soc DECIMAL(6,1),
  open_faults BIGINT, health_score DECIMAL(12,1))
COMMENT 'A score from 0 to 100 for every node from its load, its batteries and its open faults'
RETURN WITH charge AS (
  SELECT grid_node_id AS node_id, try_divide(sum(current_soc), count(current_soc)) AS soc
  FROM (SELECT * FROM {energy_asset} WHERE asset_type = 'BATTERY') JOIN {storage_asset} USING (asset_id) GROUP BY grid_node_id
), alerts AS (
  SELECT node_id, count(*) AS faults FROM {grid_event}
  WHERE resolved_ts IS NULL AND severity IN ('WARNING', 'CRITICAL') GROUP BY node_id
), rated AS (
  SELECT node_id, node_name, node_status, try_divide(current_load_mw, max_load_mw) AS ratio, soc, coalesce(faults, 0L) AS faults,
    CASE WHEN soc < 20 THEN 30 WHEN soc < 50 THEN 15 ELSE 0 END AS penalty
  FROM {grid_node} LEFT JOIN charge USING (node_id) LEFT JOIN alerts USING (node_id)
)
SELECT node_id, node_name, node_status, CAST(round(ratio * 100, 1) AS DECIMAL(12,1)), CAST(round(soc, 1) AS DECIMAL(6,1)), faults,
  CASE WHEN ratio IS NOT NULL THEN greatest(CAST(0 AS DECIMAL(12,1)), CAST(round(100 - 40 * ratio - penalty - 5 * faults, 1) AS DECIMAL(12,1))) END
FROM rated
