-- Opening balance plus sales minus purchases of unique postings with positive energy.
WITH t AS (SELECT DISTINCT * FROM energy_transaction WHERE energy_kwh > 0),
s AS (
  SELECT prosumer_id,
    sum(round(energy_kwh * unit_price, 4)) FILTER (WHERE txn_type = 'ENERGY_IN') AS cr,
    sum(round(energy_kwh * unit_price, 4)) FILTER (WHERE txn_type = 'ENERGY_OUT') AS db
  FROM t GROUP BY prosumer_id
)
SELECT a.prosumer_id, a.wallet_balance AS opening_balance,
  CAST(coalesce(s.cr, 0) AS DECIMAL(22,4)) AS credits, CAST(coalesce(s.db, 0) AS DECIMAL(22,4)) AS debits,
  CAST(a.wallet_balance + coalesce(s.cr, 0) - coalesce(s.db, 0) AS DECIMAL(22,4)) AS closing_balance
FROM prosumer_account a LEFT JOIN s USING (prosumer_id)
