-- Battery health score, fleet-wide rank by the base score (NULL last) and age on 2026-02-08.
WITH b AS (
  SELECT a.asset_id, a.manufacturer, n.node_name, s.current_soc, s.capacity_kwh, s.cycle_count, s.chemistry,
    a.asset_status, a.installation_date,
    0.4 * s.current_soc + 0.005 * CASE WHEN 6000 - s.cycle_count < 0 THEN 0 ELSE 6000 - s.cycle_count END AS base
  FROM energy_asset a JOIN storage_asset s USING (asset_id) JOIN grid_node n ON n.node_id = a.grid_node_id
)
SELECT asset_id, manufacturer, node_name, current_soc, capacity_kwh, cycle_count, chemistry, asset_status,
  CAST(round(base + CASE asset_status WHEN 'ACTIVE' THEN 30 WHEN 'IDLE' THEN 25 WHEN 'DISCHARGING' THEN 20
                                      WHEN 'MAINTENANCE' THEN 10 ELSE 0 END, 1) AS DECIMAL(8,1)) AS battery_health_score,
  CAST(rank() OVER (ORDER BY base DESC NULLS LAST) AS INTEGER) AS health_rank,
  installation_date AS install_date,
  CAST(DATE '2026-02-08' - installation_date AS INTEGER) AS age_days
FROM b
