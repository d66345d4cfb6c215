-- Accepted incidents in id order; each battery in range goes to the earliest accepted incident covering it.
WITH inc AS (SELECT * FROM blackout_incident WHERE node_id IN (SELECT node_id FROM grid_node WHERE node_id IS NOT NULL)),
b AS (
  SELECT a.asset_id, a.lat, a.lon FROM energy_asset a JOIN storage_asset s USING (asset_id)
  WHERE s.current_soc > 50 AND a.asset_status IN ('ACTIVE', 'IDLE')
), pairs AS (
  SELECT i.incident_id, b.asset_id FROM inc i, b
  WHERE 2 * 6370986.0 * asin(sqrt(least(1.0, greatest(0.0,
          pow(sin((radians(b.lat) - radians(i.lat)) / 2), 2)
          + cos(radians(i.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(i.lon)) / 2), 2))))) <= 5000
    AND sqrt(pow(b.lon - i.lon, 2) + pow(b.lat - i.lat, 2)) < 0.045
), firsts AS (SELECT asset_id, min(incident_id) AS incident_id FROM pairs GROUP BY asset_id)
SELECT i.incident_id, i.node_id, CAST(count(f.asset_id) AS INTEGER) AS dispatched,
  coalesce(list(f.asset_id ORDER BY f.asset_id) FILTER (WHERE f.asset_id IS NOT NULL), []) AS dispatched_assets
FROM inc i LEFT JOIN firsts f USING (incident_id) GROUP BY i.incident_id, i.node_id
