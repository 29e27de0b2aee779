SELECT * EXCLUDE (asset_row)
FROM assets
QUALIFY asset_row = max(asset_row) OVER (PARTITION BY itemfqn)
