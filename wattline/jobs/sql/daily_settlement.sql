-- PENDING postings of 2026-02-08 (UTC), now COMMITTED.
SELECT DISTINCT txn_id, prosumer_id, txn_ts, 'COMMITTED' AS txn_status FROM energy_transaction
WHERE txn_status = 'PENDING' AND CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-02-08'
