SELECT store_id, timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour_start,
    count(*) AS order_count, sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS revenue
FROM typed_orders
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
