WITH intervals AS (
    SELECT store_id, product_id, event_timestamp, read_on, lag(read_on) OVER shelf AS opened_on,
        (lag(stock_level) OVER shelf)::BIGINT - stock_level AS fall
    FROM stock_readings
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY event_timestamp)
), kept AS (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0) FROM purchases p
        WHERE p.store_id = i.store_id AND p.product_id = i.product_id
            AND transaction_date > opened_on AND transaction_date <= read_on
    ) AS sold
    FROM intervals i
    ANTI JOIN (SELECT * FROM typed_inventory WHERE restock_flag) USING (store_id, product_id, event_timestamp)
    WHERE fall >= 0
)
SELECT store_id, product_id, date_trunc('month', read_on)::DATE AS stock_month, count(*) AS intervals,
    sum(fall)::BIGINT AS stock_fall, sum(sold)::BIGINT AS units_sold, stock_fall - units_sold AS shrink_units,
    shrink_units * any_value(product_cost) AS shrink_cost
FROM kept
LEFT JOIN latest_products USING (product_id)
GROUP BY store_id, product_id, stock_month
