-- Each posting once, COMMITTED, with gross_amount at 4 places.
SELECT DISTINCT txn_id, 'COMMITTED' AS txn_status, CAST(round(energy_kwh * unit_price, 4) AS DECIMAL(12,4)) AS gross_amount
FROM energy_transaction
