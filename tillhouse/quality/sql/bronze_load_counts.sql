WITH stamps AS (
    SELECT 'pos_transactions' AS table_name, _ingested_at FROM pos_transactions
    UNION ALL SELECT 'store_returns', _ingested_at FROM store_returns
    UNION ALL SELECT 'order_events', _ingested_at FROM order_events
    UNION ALL SELECT 'inventory_events', _ingested_at FROM inventory_events
    UNION ALL SELECT 'stores', _ingested_at FROM stores
    UNION ALL SELECT 'calendar_days', _ingested_at FROM calendar_days
), days AS (
    SELECT table_name, timezone('UTC', _ingested_at)::DATE AS load_date, count(*) AS rows_loaded,
        count(DISTINCT _ingested_at) AS loads
    FROM stamps
    GROUP BY ALL
)
SELECT *, (sum(rows_loaded) OVER (PARTITION BY table_name ORDER BY load_date))::BIGINT AS table_rows,
    (sum(rows_loaded) OVER (PARTITION BY load_date))::BIGINT AS all_tables_loaded
FROM days
