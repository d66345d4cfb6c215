-- Wallet posting in txn_id order per prosumer with the -9999 floor, as a recursive fold.
WITH RECURSIVE t AS (
  SELECT DISTINCT txn_id, prosumer_id, asset_id, txn_type, energy_kwh, unit_price FROM energy_transaction
), p AS (
  SELECT t.*, CAST(a.wallet_balance AS DECIMAL(18,4)) AS open_bal,
    coalesce(t.energy_kwh > 0 AND t.asset_id IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL)
             AND a.prosumer_id IS NOT NULL, false) AS ok,
    t.txn_type IN ('ENERGY_IN', 'ENERGY_OUT') AS moves,
    CASE WHEN t.txn_type = 'ENERGY_IN' THEN 1 ELSE -1 END * t.energy_kwh * t.unit_price AS delta,
    row_number() OVER (PARTITION BY t.prosumer_id ORDER BY t.txn_id) AS rn
  FROM t LEFT JOIN prosumer_account a USING (prosumer_id)
), r(prosumer_id, rn, txn_id, accepted, bal) AS (
  SELECT prosumer_id, rn, txn_id,
    ok AND (NOT moves OR round(open_bal + delta, 4) >= -9999),
    CAST(CASE WHEN ok AND moves AND round(open_bal + delta, 4) >= -9999 THEN round(open_bal + delta, 4) ELSE open_bal END AS DECIMAL(18,4))
  FROM p WHERE rn = 1
  UNION ALL
  SELECT p.prosumer_id, p.rn, p.txn_id,
    p.ok AND (NOT p.moves OR round(r.bal + p.delta, 4) >= -9999),
    CAST(CASE WHEN p.ok AND p.moves AND round(r.bal + p.delta, 4) >= -9999 THEN round(r.bal + p.delta, 4) ELSE r.bal END AS DECIMAL(18,4))
  FROM r JOIN p ON p.prosumer_id = r.prosumer_id AND p.rn = r.rn + 1
)
SELECT txn_id, prosumer_id, accepted, CAST(bal AS DECIMAL(12,4)) AS balance_after FROM r
