-- The 5 nearest ACTIVE/IDLE batteries with at least 50 % charge to node 1, inside a 0.05-degree box.
WITH p AS (SELECT lat AS lat0, lon AS lon0 FROM grid_node WHERE node_id = 1),
c AS (
  SELECT a.asset_id, a.manufacturer, a.asset_status, s.current_soc, s.capacity_kwh, s.max_discharge_rate_kw,
    n.node_name,
    round(2 * 6370986.0 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin((radians(a.lat) - radians(p.lat0)) / 2), 2)
      + cos(radians(p.lat0)) * cos(radians(a.lat)) * pow(sin((radians(a.lon) - radians(p.lon0)) / 2), 2))))) / 1000, 3) AS distance_km,
    CAST(round(s.capacity_kwh * (s.current_soc - 10) * 0.01, 2) AS DECIMAL(14,2)) AS dispatchable_kwh
  FROM energy_asset a JOIN storage_asset s USING (asset_id) JOIN grid_node n ON n.node_id = a.grid_node_id, p
  WHERE s.current_soc >= 50 AND a.asset_status IN ('ACTIVE', 'IDLE')
    AND abs(a.lat - p.lat0) < 0.05 AND abs(a.lon - p.lon0) < 0.05
)
SELECT * FROM c ORDER BY distance_km, asset_id LIMIT 5
