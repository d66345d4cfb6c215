-- Outcome of retiring every FAULT asset: blocked by ownership, ledger or event rows, else deleted with its subtype rows.
WITH r AS (SELECT DISTINCT asset_id FROM energy_asset WHERE asset_status = 'FAULT'),
f AS (
  SELECT asset_id,
    asset_id IN (SELECT asset_id FROM prosumer_asset WHERE asset_id IS NOT NULL) AS own,
    asset_id IN (SELECT asset_id FROM energy_transaction WHERE asset_id IS NOT NULL) AS led,
    asset_id IN (SELECT asset_id FROM grid_event WHERE asset_id IS NOT NULL) AS evt,
    (SELECT count(*) FROM generation_asset g WHERE g.asset_id = r.asset_id)
      + (SELECT count(*) FROM storage_asset s WHERE s.asset_id = r.asset_id) AS sub
  FROM r
)
SELECT asset_id,
  CASE WHEN own OR led OR evt THEN 'BLOCKED' ELSE 'DELETED' END AS outcome,
  list_filter([CASE WHEN own THEN 'OWNERSHIP' END, CASE WHEN led THEN 'LEDGER' END, CASE WHEN evt THEN 'EVENT' END],
              lambda x: x IS NOT NULL) AS blocked_by,
  CAST(CASE WHEN own OR led OR evt THEN 0 ELSE sub END AS INTEGER) AS subtype_rows
FROM f
