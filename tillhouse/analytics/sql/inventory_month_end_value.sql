WITH stock AS (
    SELECT store_id, product_id, month_end, greatest(arg_max(stock_level, event_timestamp), 0) AS units
    FROM stock_readings
    JOIN (SELECT last_day(make_date(2025, range, 1)) AS month_end FROM range(1, 13)) ON read_on <= month_end
    GROUP BY ALL
)
SELECT store_id, month_end, count(*) AS products, sum(s.units)::BIGINT AS units,
    coalesce(sum(s.units * product_cost), 0) AS stock_value, count(*) - count(product_cost) AS products_without_cost
FROM stock s
ASOF LEFT JOIN product_days p ON s.product_id = p.product_id AND month_end >= snapshot_day
GROUP BY ALL
