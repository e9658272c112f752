SELECT *, quantity * unit_price AS revenue, CAST(date_trunc('month', transaction_date) AS DATE) AS sales_month
FROM (
    SELECT 'store' AS channel, transaction_id AS sale_id, transaction_date, customer_id, store_id, product_id, quantity,
        product_price AS unit_price, _ingested_at
    FROM typed_transactions
    UNION ALL
    SELECT 'online', order_id, transaction_date, customer_id, store_id, product_id, quantity, unit_price, _ingested_at
    FROM typed_orders
)
