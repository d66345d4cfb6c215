-- Assets whose distinct ownership rows do not total 100 %, hold bad shares or arrive repeated.
WITH d AS (
  SELECT prosumer_id, asset_id, ownership_pct, since_date, count(*) AS n FROM prosumer_asset GROUP BY ALL
), g AS (
  SELECT asset_id, count(DISTINCT prosumer_id) AS owners, CAST(sum(ownership_pct) AS DECIMAL(15,2)) AS total_pct,
    count(*) FILTER (WHERE ownership_pct NOT BETWEEN 0.01 AND 100) AS bad_share_rows,
    CAST(sum(n - 1) AS BIGINT) AS repeated_rows
  FROM d GROUP BY asset_id
)
SELECT g.*, g.asset_id IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL) AS known_asset
FROM g WHERE total_pct IS DISTINCT FROM 100 OR bad_share_rows > 0 OR repeated_rows > 0
