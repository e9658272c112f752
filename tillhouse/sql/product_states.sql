-- The document that counts per product and snapshot.
SELECT * FROM product_snapshots
WHERE product_id IS NOT NULL
QUALIFY _id = max(_id) OVER (PARTITION BY product_id, snapshot_at)
