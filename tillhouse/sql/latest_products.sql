SELECT * FROM product_states QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY product_id)
