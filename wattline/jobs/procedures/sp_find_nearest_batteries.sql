(lat DOUBLE, lng DOUBLE, min_soc DECIMAL(5,2), top_n INT)
RETURNS TABLE (asset_id BIGINT, manufacturer STRING, asset_status STRING, current_soc DECIMAL(5,2), capacity_kwh DECIMAL(10,3),
  max_discharge_rate_kw DECIMAL(8,3), node_name STRING, distance_km DOUBLE, dispatchable_kwh DECIMAL(14,2))
COMMENT 'The closest available batteries with enough charge within 0.05 degrees of a point'
RETURN WITH charged AS (
  SELECT asset_id, manufacturer, asset_status, current_soc, capacity_kwh, max_discharge_rate_kw, node_name,
    round({metres} / 1000, 3) AS distance_km,
    CAST(round(capacity_kwh * (current_soc - 10) / 100, 2) AS DECIMAL(14,2)) AS dispatchable_kwh
  FROM (SELECT * FROM {energy_asset} WHERE asset_status IN ('ACTIVE', 'IDLE')) JOIN {storage_asset} USING (asset_id)
    JOIN (SELECT node_id AS grid_node_id, node_name FROM {grid_node}) USING (grid_node_id)
  WHERE current_soc >= sp_find_nearest_batteries.min_soc
    AND abs(lat - sp_find_nearest_batteries.lat) < 0.05D AND abs(lon - sp_find_nearest_batteries.lng) < 0.05D
)
SELECT asset_id, manufacturer, asset_status, current_soc, capacity_kwh, max_discharge_rate_kw, node_name, distance_km, dispatchable_kwh
FROM (SELECT *, row_number() OVER (ORDER BY distance_km, asset_id) AS place FROM charged)
WHERE place <= sp_find_nearest_batteries.top_n
