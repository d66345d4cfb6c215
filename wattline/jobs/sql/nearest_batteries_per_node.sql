-- For every node as a search point, its 3 nearest available batteries with at least 50 % charge.
WITH b AS (
  SELECT a.asset_id, a.lat, a.lon, s.capacity_kwh, s.current_soc
  FROM energy_asset a JOIN storage_asset s USING (asset_id)
  WHERE s.current_soc >= 50 AND a.asset_status IN ('ACTIVE', 'IDLE')
    AND a.grid_node_id IN (SELECT node_id FROM grid_node)
), pairs AS (
  SELECT p.node_id, b.asset_id,
    round(2 * 6370986.0 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin((radians(b.lat) - radians(p.lat)) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(p.lon)) / 2), 2))))) / 1000, 3) AS distance_km,
    CAST(round(b.capacity_kwh * (b.current_soc - 10) * 0.01, 2) AS DECIMAL(14,2)) AS dispatchable_kwh
  FROM grid_node p JOIN b ON abs(b.lat - p.lat) < 0.05 AND abs(b.lon - p.lon) < 0.05
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY node_id ORDER BY distance_km, asset_id) AS INTEGER) AS rank FROM pairs
)
SELECT node_id, rank, asset_id, distance_km, dispatchable_kwh FROM r WHERE rank <= 3
