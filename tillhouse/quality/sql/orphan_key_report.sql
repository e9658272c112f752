WITH uses AS (
    SELECT 'pos_transactions' AS table_name, store_id, product_id, customer_id, _ingested_at FROM pos_transactions
    UNION ALL SELECT 'order_events', store_id, product_id, customer_id, _ingested_at FROM order_events
    UNION ALL SELECT 'inventory_events', store_id, product_id, NULL, _ingested_at FROM inventory_events
    UNION ALL SELECT 'store_returns', store_id, product_id, NULL, _ingested_at FROM store_returns
), orphans AS (
    SELECT *, 'store_id' AS column_name, store_id AS missing_id FROM uses ANTI JOIN stores USING (store_id)
    UNION ALL SELECT *, 'product_id', product_id FROM uses ANTI JOIN product_snapshots USING (product_id)
    UNION ALL SELECT *, 'customer_id', customer_id FROM uses ANTI JOIN customer_snapshots USING (customer_id)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(_ingested_at) AS first_ingested_at,
    max(_ingested_at) AS last_ingested_at
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
