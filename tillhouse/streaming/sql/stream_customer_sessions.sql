WITH events AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER customer) > 1800000000 AS after_pause
    FROM typed_orders
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE after_pause) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS session_no
    FROM events
)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS order_count,
    sum(quantity * unit_price) AS revenue
FROM numbered
GROUP BY customer_id, session_no
