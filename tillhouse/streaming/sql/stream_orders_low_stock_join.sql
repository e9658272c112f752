SELECT order_id, event_id, store_id, product_id, quantity, stock_level, o.event_timestamp AS ordered_at,
    i.event_timestamp AS reported_at
FROM typed_orders o
JOIN typed_inventory i USING (store_id, product_id)
WHERE stock_level <= reorder_threshold
    AND epoch_us(i.event_timestamp) - epoch_us(o.event_timestamp) BETWEEN 0 AND 86400000000
