-- Unique postings breaking NOT NULL, CHECK, enum or length rules, with reasons in rule order.
WITH t AS (SELECT DISTINCT * FROM energy_transaction)
SELECT txn_id, reasons FROM (
  SELECT txn_id, list_filter([
    CASE WHEN prosumer_id IS NULL THEN 'PROSUMER_ID_NULL' END,
    CASE WHEN asset_id IS NULL THEN 'ASSET_ID_NULL' END,
    CASE WHEN txn_type IS NULL THEN 'TXN_TYPE_NULL' END,
    CASE WHEN energy_kwh IS NULL THEN 'ENERGY_KWH_NULL' END,
    CASE WHEN unit_price IS NULL THEN 'UNIT_PRICE_NULL' END,
    CASE WHEN tariff_period IS NULL THEN 'TARIFF_PERIOD_NULL' END,
    CASE WHEN txn_ts IS NULL THEN 'TXN_TS_NULL' END,
    CASE WHEN energy_kwh <= 0 THEN 'ENERGY_KWH_NOT_POSITIVE' END,
    CASE WHEN txn_type NOT IN ('ENERGY_IN', 'ENERGY_OUT', 'ADJUSTMENT', 'FEE') THEN 'TXN_TYPE_DOMAIN' END,
    CASE WHEN tariff_period NOT IN ('PEAK', 'OFF_PEAK', 'SHOULDER') THEN 'TARIFF_PERIOD_DOMAIN' END,
    CASE WHEN txn_status NOT IN ('PENDING', 'COMMITTED', 'REVERSED') THEN 'TXN_STATUS_DOMAIN' END,
    CASE WHEN length(reference_id) > 64 THEN 'REFERENCE_ID_TOO_LONG' END
  ], lambda x: x IS NOT NULL) AS reasons FROM t
) WHERE len(reasons) > 0
