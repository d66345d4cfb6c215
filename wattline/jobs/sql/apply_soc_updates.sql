-- Battery snapshot after the charge feed up to 2026-02-09 00:00 UTC (greatest seq wins).
WITH w AS (
  SELECT asset_id, arg_max(new_soc, seq) AS v, max(seq) AS last_seq FROM soc_change
  WHERE ts <= TIMESTAMPTZ '2026-02-09 00:00:00+00' AND new_soc BETWEEN 0 AND 100 GROUP BY asset_id
)
SELECT s.asset_id, s.capacity_kwh, coalesce(w.v, s.current_soc) AS current_soc, s.cycle_count, s.chemistry,
  s.max_charge_rate_kw, s.max_discharge_rate_kw, w.last_seq
FROM storage_asset s LEFT JOIN w USING (asset_id)
