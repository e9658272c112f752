SELECT *, coalesce(stock_level <= reorder_threshold, false) AS is_low, timezone('UTC', event_timestamp)::DATE AS read_on
FROM typed_inventory
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND stock_level IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY store_id, product_id, event_timestamp
    ORDER BY event_id DESC NULLS LAST, stock_level DESC, reorder_threshold DESC NULLS LAST
)
