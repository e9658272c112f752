SELECT transaction_date, store_id, l.product_id, sum(quantity)::BIGINT AS total_quantity_sold,
    sum(quantity * coalesce(unit_price, product_retail_price)) AS total_revenue, count(*) AS transaction_count,
    count(*) FILTER (WHERE unit_price IS NULL AND product_retail_price IS NOT NULL) AS filled_lines,
    count(*) FILTER (WHERE unit_price IS NULL AND product_retail_price IS NULL) AS unpriced_lines
FROM sale_lines l
ASOF LEFT JOIN product_days p ON l.product_id = p.product_id AND transaction_date >= snapshot_day
GROUP BY ALL
