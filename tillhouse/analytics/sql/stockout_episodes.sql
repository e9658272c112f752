WITH runs AS (
    SELECT *, count(*) FILTER (WHERE stock_level > 0) OVER shelf AS run_no,
        lead(event_timestamp) OVER shelf AS next_read
    FROM stock_readings
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY event_timestamp)
)
SELECT store_id, product_id, min(event_timestamp) AS started_at, last(next_read ORDER BY event_timestamp) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9 AS duration_hours, count(*) AS readings,
    min(stock_level) AS lowest_level
FROM runs
WHERE stock_level <= 0
GROUP BY store_id, product_id, run_no
