-- Grid events breaking NOT NULL or enum rules, with reasons in rule order.
SELECT event_id, reasons FROM (
  SELECT event_id, list_filter([
    CASE WHEN event_type IS NULL THEN 'EVENT_TYPE_NULL' END,
    CASE WHEN event_type NOT IN ('BLACKOUT', 'OVERLOAD', 'VOLTAGE_SAG', 'FREQ_DEVIATION', 'BATTERY_LOW',
                                 'BATTERY_FULL', 'LOAD_BALANCE', 'MAINTENANCE') THEN 'EVENT_TYPE_DOMAIN' END,
    CASE WHEN severity NOT IN ('INFO', 'WARNING', 'CRITICAL') THEN 'SEVERITY_DOMAIN' END,
    CASE WHEN triggered_by NOT IN ('TRIGGER', 'EVENT_SCHEDULER', 'MANUAL', 'API') THEN 'TRIGGERED_BY_DOMAIN' END
  ], lambda x: x IS NOT NULL) AS reasons FROM grid_event
) WHERE len(reasons) > 0
