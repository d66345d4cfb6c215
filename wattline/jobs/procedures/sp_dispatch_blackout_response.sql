(lat DOUBLE, lng DOUBLE, node_id BIGINT)
RETURNS TABLE (asset_id BIGINT, grid_node_id BIGINT, distance_km DECIMAL(10,3))
COMMENT 'The batteries that a blackout at a point would set discharging; none for an unknown node'
RETURN SELECT asset_id, grid_node_id, CAST(round(metres / 1000, 3) AS DECIMAL(10,3))
FROM (
  SELECT asset_id, grid_node_id, {metres} AS metres,
    sqrt(pow(lon - sp_dispatch_blackout_response.lng, 2) + pow(lat - sp_dispatch_blackout_response.lat, 2)) AS degrees,
    sp_dispatch_blackout_response.node_id AS called_for
  FROM (SELECT * FROM {energy_asset} WHERE asset_status IN ('ACTIVE', 'IDLE')) JOIN {storage_asset} USING (asset_id)
  WHERE current_soc > 50
) LEFT SEMI JOIN (SELECT node_id AS known FROM {grid_node}) ON called_for = known
WHERE metres <= 5000 AND degrees < 0.045D
