WITH lines AS (
    SELECT transaction_date, store_id, product_id, quantity, product_price AS unit_price, row_number() OVER (
        PARTITION BY transaction_id, transaction_date, store_id, product_id, customer_id, raw.quantity,
            raw.product_price
    ) AS copy_no
    FROM typed_transactions
    UNION ALL
    SELECT transaction_date, store_id, product_id, quantity, unit_price, row_number() OVER (
        PARTITION BY order_id, transaction_date, raw.stock_date, product_id, customer_id, store_id, quantity,
            unit_price, raw.event_timestamp
    )
    FROM typed_orders
)
SELECT transaction_date, store_id, product_id, sum(quantity)::BIGINT AS total_quantity_sold,
    sum(quantity * unit_price) AS total_revenue, count(*) AS transaction_count, rebuilt
FROM (SELECT *, (transaction_date BETWEEN '2025-07-01' AND '2025-07-31') IS TRUE AS rebuilt FROM lines)
WHERE copy_no = 1 OR NOT rebuilt
GROUP BY ALL
