-- The document that counts per product at the end of each day with a snapshot.
SELECT *, timezone('UTC', snapshot_at)::DATE AS snapshot_day FROM product_states
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY product_id, snapshot_day)
