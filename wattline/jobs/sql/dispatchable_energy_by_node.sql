-- Per node: available batteries above 10 % charge, their energy above the floor and discharge rate.
WITH b AS (
  SELECT a.grid_node_id AS node_id, s.* FROM energy_asset a JOIN storage_asset s USING (asset_id)
  WHERE a.asset_status IN ('ACTIVE', 'IDLE') AND s.current_soc > 10
), g AS (
  SELECT node_id, count(*) AS batteries, sum(capacity_kwh * (current_soc - 10) * 0.01) AS kwh,
    sum(max_discharge_rate_kw) AS kw FROM b GROUP BY 1
)
SELECT n.node_id, coalesce(g.batteries, 0) AS batteries,
  CAST(coalesce(round(g.kwh, 2), 0) AS DECIMAL(20,2)) AS dispatchable_kwh,
  CAST(coalesce(g.kw, 0) AS DECIMAL(18,3)) AS max_discharge_kw
FROM grid_node n LEFT JOIN g USING (node_id)
