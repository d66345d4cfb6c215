-- Node health score: 100 - 40 * load ratio - battery penalty - 5 per open fault, floored at 0.
WITH soc AS (
  SELECT a.grid_node_id AS node_id, sum(CAST(s.current_soc * 100 AS HUGEINT)) AS si, count(*) AS sn
  FROM energy_asset a JOIN storage_asset s USING (asset_id) WHERE a.asset_type = 'BATTERY' GROUP BY 1
), ev AS (
  SELECT node_id, count(*) AS c FROM grid_event
  WHERE resolved_ts IS NULL AND severity IN ('WARNING', 'CRITICAL') GROUP BY 1
), n AS (
  SELECT g.*, CAST(current_load_mw * 1000 AS HUGEINT) AS l, CAST(max_load_mw * 1000 AS HUGEINT) AS m,
    coalesce(ev.c, 0) AS faults, soc.si, soc.sn,
    CASE WHEN soc.sn > 0 AND soc.si < 2000 * soc.sn THEN 30 WHEN soc.sn > 0 AND soc.si < 5000 * soc.sn THEN 15 ELSE 0 END AS pen
  FROM grid_node g LEFT JOIN soc USING (node_id) LEFT JOIN ev USING (node_id)
), s AS (
  SELECT *, 10 * (100 - pen - 5 * faults) * m - 400 * l AS num FROM n
)
SELECT node_id, node_name, node_status,
  CASE WHEN m <> 0 THEN CAST(CAST(sign(l) * sign(m) * ((2 * abs(l * 1000) + abs(m)) // (2 * abs(m))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(12,1)) END AS load_pct,
  CASE WHEN sn > 0 THEN CAST(CAST(sign(si) * ((2 * abs(si) + 10 * sn) // (20 * sn)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(6,1)) END AS avg_battery_soc,
  faults AS open_faults,
  CASE WHEN m <> 0 AND l IS NOT NULL THEN CAST(greatest(0, CAST(sign(num) * sign(m) * ((2 * abs(num) + abs(m)) // (2 * abs(m))) AS DECIMAL(18,0))) * 0.1 AS DECIMAL(12,1)) END AS health_score
FROM s
