SELECT store_id, product_id, event_id, stock_level, reorder_threshold, event_timestamp, is_low AS needs_reorder
FROM stock_readings
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY store_id, product_id)
