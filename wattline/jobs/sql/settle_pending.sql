-- Statuses after settling the PENDING postings of 2026-02-08 (UTC).
SELECT DISTINCT txn_id, txn_status AS old_status,
  CASE WHEN txn_status = 'PENDING' AND CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-02-08'
       THEN 'COMMITTED' ELSE txn_status END AS new_status
FROM energy_transaction
