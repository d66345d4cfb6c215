-- Rows of prosumers 1, 2 and 3, unchanged.
SELECT * FROM energy_transaction WHERE prosumer_id IN (1, 2, 3)
