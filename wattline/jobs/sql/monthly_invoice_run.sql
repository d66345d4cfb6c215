-- Invoice lines of every prosumer for February 2026 (UTC dates, inclusive).
WITH t AS (
  SELECT DISTINCT * FROM energy_transaction
  WHERE txn_status = 'COMMITTED'
    AND CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
), g AS (
  SELECT prosumer_id, txn_type, tariff_period, count(*) AS txn_count, sum(energy_kwh) AS kwh,
    sum(CAST(unit_price * 1000000 AS HUGEINT)) AS pu, sum(energy_kwh * unit_price) AS sub
  FROM t GROUP BY ALL
)
SELECT g.prosumer_id, a.full_name, a.tariff_class, g.txn_type, g.tariff_period, g.txn_count,
  CAST(round(kwh, 3) AS DECIMAL(20,3)) AS total_kwh,
  CAST(CAST(sign(pu) * ((2 * abs(pu) + txn_count) // (2 * txn_count)) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_unit_price,
  CAST(round(sub, 4) AS DECIMAL(24,4)) AS subtotal,
  CASE g.txn_type WHEN 'ENERGY_IN' THEN 'CREDIT' WHEN 'ENERGY_OUT' THEN 'DEBIT' ELSE 'ADJUSTMENT' END AS ledger_side
FROM g JOIN prosumer_account a USING (prosumer_id)
