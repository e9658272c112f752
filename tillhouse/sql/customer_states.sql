-- The document that counts per customer and snapshot, with all its fields also as one value.
SELECT *, struct_pack(*COLUMNS(* EXCLUDE (snapshot_at))) AS document FROM customer_snapshots
WHERE customer_id IS NOT NULL
QUALIFY _id = max(_id) OVER (PARTITION BY customer_id, snapshot_at)
