WITH stock AS (
    SELECT store_id, product_id, arg_max(stock_level, event_timestamp) AS stock_level, max(event_timestamp) AS read_at
    FROM stock_readings
    WHERE read_on <= '2025-12-31'
    GROUP BY ALL
)
SELECT store_id, product_id, stock_level, read_at, coalesce(sum(quantity), 0)::BIGINT AS units_28d,
    28 * greatest(stock_level, 0)::DOUBLE / sum(quantity) AS days_of_cover
FROM stock
LEFT JOIN (SELECT * FROM purchases WHERE transaction_date BETWEEN '2025-12-04' AND '2025-12-31')
    USING (store_id, product_id)
GROUP BY store_id, product_id, stock_level, read_at
