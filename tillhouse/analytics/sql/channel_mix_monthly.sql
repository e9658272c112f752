SELECT store_id, sales_month, coalesce(sum(revenue) FILTER (WHERE channel = 'store'), 0) AS store_revenue,
    coalesce(sum(revenue) FILTER (WHERE channel = 'online'), 0) AS online_revenue,
    sum(IF(channel = 'online', quantity, 0)) / sum(quantity) AS online_unit_share,
    count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE channel = 'online') AS store_only_customers,
    count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE channel = 'store') AS online_only_customers,
    count(DISTINCT customer_id) - store_only_customers - online_only_customers AS both_customers
FROM purchases
GROUP BY store_id, sales_month
