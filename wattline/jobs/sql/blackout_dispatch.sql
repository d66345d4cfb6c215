-- Batteries a blackout call at node 1's location would set discharging.
WITH p AS (SELECT lat AS lat0, lon AS lon0 FROM grid_node WHERE node_id = 1),
c AS (
  SELECT a.asset_id, a.grid_node_id,
    2 * 6370986.0 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin((radians(a.lat) - radians(p.lat0)) / 2), 2)
      + cos(radians(p.lat0)) * cos(radians(a.lat)) * pow(sin((radians(a.lon) - radians(p.lon0)) / 2), 2))))) AS d,
    sqrt(pow(a.lon - p.lon0, 2) + pow(a.lat - p.lat0, 2)) AS deg
  FROM energy_asset a JOIN storage_asset s USING (asset_id), p
  WHERE s.current_soc > 50 AND a.asset_status IN ('ACTIVE', 'IDLE')
)
SELECT asset_id, grid_node_id, CAST(round(d / 1000, 3) AS DECIMAL(10,3)) AS distance_km
FROM c WHERE d <= 5000 AND deg < 0.045
