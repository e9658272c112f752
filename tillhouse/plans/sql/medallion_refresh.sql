WITH summaries (names, row_count, failed_rows, units, total_revenue) AS (
    SELECT ['silver_transactions'], count(*), count(*) FILTER (WHERE (quantity > 0) IS NOT TRUE), sum(quantity),
        sum(quantity * product_price)
    FROM typed_transactions
    UNION ALL
    SELECT ['silver_orders'], count(*), count(*) FILTER (WHERE (quantity > 0) IS NOT TRUE OR order_id IS NULL),
        sum(quantity), sum(quantity * unit_price)
    FROM order_events
    UNION ALL
    SELECT ['silver_inventory'], count(*), count(*) FILTER (WHERE (stock_level >= 0) IS NOT TRUE), sum(stock_level),
        NULL
    FROM inventory_events
    UNION ALL SELECT ['silver_calendar'], count(*), 0, NULL, NULL FROM calendar_days
    UNION ALL SELECT ['silver_stores', 'gold_dim_stores'], count(*), 0, NULL, NULL FROM stores
    UNION ALL SELECT ['silver_products', 'gold_dim_products'], count(*), 0, NULL, NULL FROM product_snapshots
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM product_snapshots)
    UNION ALL SELECT ['silver_customers_scd2'], count(*), 0, NULL, NULL FROM customer_versions
    UNION ALL SELECT ['gold_dim_customers'], count(DISTINCT customer_id), 0, NULL, NULL FROM customer_snapshots
    UNION ALL SELECT ['gold_fact_sales'], count(*), 0, sum(total_quantity_sold), sum(total_revenue) FROM sales_fact
)
SELECT unnest(names) AS table_name, row_count, failed_rows, units::BIGINT AS total_units, total_revenue FROM summaries
