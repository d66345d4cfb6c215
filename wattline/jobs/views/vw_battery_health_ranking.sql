-- Battery score, fleet-wide rank and age. The rank comes from a count per distinct base score, so
-- no task sorts the whole fleet.
WITH batteries AS (
  SELECT asset_id, manufacturer, node_name, current_soc, capacity_kwh, cycle_count, chemistry, asset_status,
    installation_date,
    CAST(0.4BD * current_soc + 0.005BD * if(cycle_count > 6000, 0, 6000 - cycle_count) AS DECIMAL(26,3)) AS base
  FROM {energy_asset} a JOIN {storage_asset} USING (asset_id) JOIN {grid_node} n ON n.node_id = a.grid_node_id
), ranks AS (
  SELECT base, CAST(1 + coalesce(sum(count(*)) OVER (
    ORDER BY base DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS health_rank
  FROM batteries GROUP BY base
)
SELECT asset_id, manufacturer, node_name, current_soc, capacity_kwh, cycle_count, chemistry, asset_status,
  CAST(round(b.base + CASE asset_status WHEN 'ACTIVE' THEN 30 WHEN 'IDLE' THEN 25 WHEN 'DISCHARGING' THEN 20
                                        WHEN 'MAINTENANCE' THEN 10 ELSE 0 END, 1) AS DECIMAL(8,1)) AS battery_health_score,
  health_rank, installation_date AS install_date,
  datediff(DATE '{as_of}', installation_date) AS age_days
FROM batteries b JOIN ranks r ON b.base <=> r.base
