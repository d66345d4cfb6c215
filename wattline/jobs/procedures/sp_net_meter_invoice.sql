(prosumer_id BIGINT, from_date DATE, to_date DATE)
RETURNS TABLE (prosumer_id BIGINT, full_name STRING, tariff_class STRING, txn_type STRING, tariff_period STRING, txn_count BIGINT,
  total_kwh DECIMAL(20,3), avg_unit_price DECIMAL(14,6), subtotal DECIMAL(24,4), ledger_side STRING)
COMMENT 'Invoice lines over an inclusive range of UTC dates, for one prosumer or with NULL for all'
RETURN WITH posted AS (
  SELECT DISTINCT * FROM {energy_transaction}
  WHERE txn_status = 'COMMITTED' AND txn_ts >= to_timestamp(sp_net_meter_invoice.from_date)
    AND txn_ts < to_timestamp(date_add(sp_net_meter_invoice.to_date, 1))
    AND prosumer_id = coalesce(sp_net_meter_invoice.prosumer_id, prosumer_id)
), lines AS (
  SELECT prosumer_id, txn_type, tariff_period, count(*) AS txn_count, sum(energy_kwh) AS kwh,
    try_divide(CAST(sum(unit_price) AS DECIMAL(28,6)), CAST(count(unit_price) AS DECIMAL(10,0))) AS price,
    sum(energy_kwh * unit_price) AS amount
  FROM posted GROUP BY prosumer_id, txn_type, tariff_period
)
SELECT prosumer_id, full_name, tariff_class, txn_type, tariff_period, txn_count, CAST(round(kwh, 3) AS DECIMAL(20,3)),
  CAST(round(price, 6) AS DECIMAL(14,6)), CAST(round(amount, 4) AS DECIMAL(24,4)),
  CASE txn_type WHEN 'ENERGY_IN' THEN 'CREDIT' WHEN 'ENERGY_OUT' THEN 'DEBIT' ELSE 'ADJUSTMENT' END
FROM lines JOIN (SELECT prosumer_id, full_name, tariff_class FROM {prosumer_account}) USING (prosumer_id)
