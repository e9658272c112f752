SELECT * EXCLUDE (_ingested_at, _source, raw), min(_ingested_at) OVER (PARTITION BY order_id) AS first_ingested_at
FROM typed_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
        transaction_date DESC NULLS LAST, stock_date DESC NULLS LAST, product_id DESC NULLS LAST,
        customer_id DESC NULLS LAST, store_id DESC NULLS LAST
)
