-- Accounts breaking NOT NULL, CHECK, enum or length rules, with reasons in rule order.
SELECT prosumer_id, reasons FROM (
  SELECT prosumer_id, list_filter([
    CASE WHEN length(full_name) > 200 THEN 'FULL_NAME_TOO_LONG' END,
    CASE WHEN length(email) > 254 THEN 'EMAIL_TOO_LONG' END,
    CASE WHEN wallet_balance < -9999 THEN 'WALLET_BELOW_FLOOR' END,
    CASE WHEN tariff_class NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL') THEN 'TARIFF_CLASS_DOMAIN' END,
    CASE WHEN full_name IS NULL THEN 'FULL_NAME_NULL' END,
    CASE WHEN email IS NULL THEN 'EMAIL_NULL' END,
    CASE WHEN grid_node_id IS NULL THEN 'GRID_NODE_ID_NULL' END,
    CASE WHEN wallet_balance IS NULL THEN 'WALLET_BALANCE_NULL' END,
    CASE WHEN enrollment_date IS NULL THEN 'ENROLLMENT_DATE_NULL' END
  ], lambda x: x IS NOT NULL) AS reasons FROM prosumer_account
) WHERE len(reasons) > 0
