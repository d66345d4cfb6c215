-- Detail rows on assets of the wrong type or no asset, and generators or batteries without details.
SELECT 'GENERATION' AS subtype, g.asset_id, a.asset_type FROM generation_asset g LEFT JOIN energy_asset a USING (asset_id)
  WHERE a.asset_type IS NULL OR a.asset_type NOT IN ('SOLAR', 'WIND')
UNION ALL
SELECT 'STORAGE', s.asset_id, a.asset_type FROM storage_asset s LEFT JOIN energy_asset a USING (asset_id)
  WHERE a.asset_type IS NULL OR a.asset_type <> 'BATTERY'
UNION ALL
SELECT 'GENERATION_MISSING', asset_id, asset_type FROM energy_asset
  WHERE asset_type IN ('SOLAR', 'WIND') AND asset_id NOT IN (SELECT asset_id FROM generation_asset WHERE asset_id IS NOT NULL)
UNION ALL
SELECT 'STORAGE_MISSING', asset_id, asset_type FROM energy_asset
  WHERE asset_type = 'BATTERY' AND asset_id NOT IN (SELECT asset_id FROM storage_asset WHERE asset_id IS NOT NULL)
