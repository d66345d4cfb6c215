-- Per node: load utilisation, asset counts by status, mean battery charge, open critical events.
WITH ac AS (
  SELECT grid_node_id AS node_id, count(DISTINCT asset_id) AS total_assets,
    count(*) FILTER (WHERE asset_status = 'ACTIVE') AS assets_active,
    count(*) FILTER (WHERE asset_status = 'DISCHARGING') AS batteries_discharging,
    count(*) FILTER (WHERE asset_status = 'FAULT') AS assets_in_fault
  FROM energy_asset GROUP BY 1
), soc AS (
  SELECT a.grid_node_id AS node_id, sum(CAST(s.current_soc * 100 AS HUGEINT)) AS si, count(*) AS sn
  FROM energy_asset a JOIN storage_asset s USING (asset_id) GROUP BY 1
), ev AS (
  SELECT node_id, count(*) AS c FROM grid_event WHERE resolved_ts IS NULL AND severity = 'CRITICAL' GROUP BY 1
), n AS (
  SELECT *, CAST(current_load_mw * 1000 AS HUGEINT) AS l, CAST(max_load_mw * 1000 AS HUGEINT) AS m FROM grid_node
)
SELECT n.node_id, n.node_name, n.node_status, n.current_load_mw, n.max_load_mw,
  CASE WHEN m <> 0 THEN CAST(CAST(sign(l) * sign(m) * ((2 * abs(l * 1000) + abs(m)) // (2 * abs(m))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(12,1)) END AS load_utilisation_pct,
  coalesce(ac.total_assets, 0) AS total_assets, coalesce(ac.assets_active, 0) AS assets_active,
  coalesce(ac.batteries_discharging, 0) AS batteries_discharging, coalesce(ac.assets_in_fault, 0) AS assets_in_fault,
  CASE WHEN sn > 0 THEN CAST(CAST(sign(si) * ((2 * abs(si) + 10 * sn) // (20 * sn)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(6,1)) END AS avg_battery_soc_pct,
  coalesce(ev.c, 0) AS open_critical_events
FROM n LEFT JOIN ac USING (node_id) LEFT JOIN soc USING (node_id) LEFT JOIN ev USING (node_id)
