SELECT store_id, product_id, event_timestamp AS alert_at, stock_level, reorder_threshold,
    lag(stock_level) OVER shelf AS previous_level
FROM stock_readings
WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY event_timestamp)
QUALIFY is_low AND NOT lag(is_low, 1, false) OVER shelf
