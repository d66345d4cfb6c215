-- For every generator the five nearest available batteries with at least 50 % charge, itself excepted.
WITH p AS (SELECT asset_id AS generator_id, lat AS lat0, lon AS lon0 FROM energy_asset WHERE asset_id IN (SELECT asset_id FROM generation_asset)),
c AS (
  SELECT p.generator_id, a.asset_id,
    round(2 * 6370986.0 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin((radians(a.lat) - radians(p.lat0)) / 2), 2)
      + cos(radians(p.lat0)) * cos(radians(a.lat)) * pow(sin((radians(a.lon) - radians(p.lon0)) / 2), 2))))) / 1000, 3) AS distance_km,
    CAST(round(s.capacity_kwh * (s.current_soc - 10) * 0.01, 2) AS DECIMAL(14,2)) AS dispatchable_kwh
  FROM energy_asset a JOIN storage_asset s USING (asset_id) JOIN p ON p.generator_id <> a.asset_id
  WHERE s.current_soc >= 50 AND a.asset_status IN ('ACTIVE', 'IDLE') AND a.grid_node_id IN (SELECT node_id FROM grid_node)
)
SELECT generator_id, row_number() OVER (PARTITION BY generator_id ORDER BY distance_km, asset_id) AS rank, asset_id, distance_km, dispatchable_kwh
FROM c QUALIFY rank <= 5
