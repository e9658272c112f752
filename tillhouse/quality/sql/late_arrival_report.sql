WITH dated AS (
    SELECT 'pos_transactions' AS table_name, transaction_date AS business_date, _ingested_at FROM typed_transactions
    UNION ALL SELECT 'order_events', transaction_date, _ingested_at FROM typed_orders
    UNION ALL SELECT 'store_returns', return_date, _ingested_at FROM typed_returns
    UNION ALL SELECT 'inventory_events', timezone('UTC', event_timestamp)::DATE, _ingested_at FROM typed_inventory
), counts AS (
    SELECT table_name, (timezone('UTC', _ingested_at)::DATE - business_date)::INTEGER AS days_late,
        count(*) AS row_count
    FROM dated
    GROUP BY ALL
)
SELECT c.*, sum(o.row_count) FILTER (WHERE o.days_late <= c.days_late)
    / sum(o.row_count) FILTER (WHERE o.days_late IS NOT NULL) AS arrived_share
FROM counts c
JOIN counts o ON o.table_name = c.table_name
GROUP BY ALL
