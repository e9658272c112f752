SELECT * EXCLUDE (snapshot_at) FROM product_snapshots
WHERE snapshot_at = (SELECT max(snapshot_at) FROM product_snapshots)
