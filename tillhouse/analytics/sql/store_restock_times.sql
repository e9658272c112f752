WITH judged AS (
    SELECT * REPLACE (coalesce(stock_level <= last_value(reorder_threshold IGNORE NULLS) OVER shelf, false) AS is_low)
    FROM stock_readings
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY event_timestamp)
), runs AS (
    SELECT *, count(*) FILTER (WHERE NOT is_low) OVER shelf AS run, lead(event_timestamp) OVER shelf AS next_at
    FROM judged
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY event_timestamp)
), episodes AS (
    SELECT store_id, min(read_on) AS began_on, min(stock_level) AS lowest_level,
        (epoch_us(last(next_at ORDER BY event_timestamp)) - epoch_us(min(event_timestamp))) / 3.6e9 AS hours
    FROM runs
    WHERE is_low
    GROUP BY store_id, product_id, run
)
SELECT store_id, date_trunc('month', began_on)::DATE AS alert_month, count(*) AS alerts, count(hours) AS restocked,
    count(*) FILTER (WHERE lowest_level <= 0) AS ran_out, avg(hours) AS mean_hours, max(hours) AS longest_hours
FROM episodes
GROUP BY ALL
