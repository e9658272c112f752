SELECT order_id, o.store_id, o.product_id, quantity, o.event_timestamp, stock_level, r.event_timestamp AS read_at,
    quantity > stock_level AS is_short
FROM typed_orders o
ASOF LEFT JOIN stock_readings r
    ON o.store_id = r.store_id AND o.product_id = r.product_id AND o.event_timestamp >= r.event_timestamp
