WITH readings AS (
    SELECT * FROM stock_readings WHERE read_on <= DATE '2025-12-31'
), watched AS (
    SELECT store_id, product_id, min(read_on) AS first_day, DATE '2025-12-31' AS last_day,
        arg_max(stock_level, event_timestamp) <= 0 AS still_empty
    FROM readings
    GROUP BY store_id, product_id
), outages AS (
    -- The seconds from each empty reading to the next reading, or to the end of the watch.
    SELECT store_id, product_id, floor(epoch(event_timestamp)) AS since,
        floor(coalesce(epoch(lead(event_timestamp) OVER shelf), epoch(DATE '2026-01-01'))) AS until,
        lag(stock_level, 1, 1) OVER shelf > 0 AS is_new
    FROM readings
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY event_timestamp)
    QUALIFY stock_level <= 0
), sold AS (
    SELECT p.*, 86400 = (
        SELECT coalesce(sum(greatest(
            least(until, epoch(transaction_date + 1)) - greatest(since, epoch(transaction_date)), 0
        )), 0)
        FROM outages o
        WHERE o.store_id = p.store_id AND o.product_id = p.product_id
    ) AS empty_all_day
    FROM purchases p
    JOIN watched USING (store_id, product_id)
    WHERE transaction_date BETWEEN first_day AND last_day
), shelves AS (
    SELECT *, last_day - first_day + 1 - coalesce(stockout_days, 0) AS days_in_stock
    FROM watched
    LEFT JOIN (
        SELECT store_id, product_id, count(*) FILTER (WHERE is_new) AS stockouts,
            sum(until - since) / 86400 AS stockout_days
        FROM outages
        GROUP BY ALL
    ) USING (store_id, product_id)
    LEFT JOIN (
        SELECT store_id, product_id, sum(quantity) FILTER (WHERE NOT empty_all_day) AS units_in,
            sum(quantity) FILTER (WHERE empty_all_day) AS units_out, sum(revenue) FILTER (WHERE unit_price > 0) AS paid,
            sum(quantity) FILTER (WHERE unit_price > 0) AS paid_units
        FROM sold
        GROUP BY ALL
    ) USING (store_id, product_id)
)
SELECT store_id, product_id, stockouts, stockout_days,
    (
        coalesce(units_in, 0)
        + 28 * coalesce(sum(units_in) OVER product, 0) / greatest(sum(days_in_stock) OVER product, 1)
    ) / (days_in_stock + 28) AS daily_demand,
    greatest(daily_demand * stockout_days - coalesce(units_out, 0), 0) AS lost_units,
    IF(lost_units = 0, 0, lost_units * sum(paid) OVER product / sum(paid_units) OVER product) AS lost_revenue,
    still_empty
FROM shelves
WINDOW product AS (PARTITION BY product_id)
QUALIFY stockout_days > 0
