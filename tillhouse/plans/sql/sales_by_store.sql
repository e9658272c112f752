SELECT store_id, sum(revenue) AS gross_revenue, sum(revenue - quantity * product_cost) AS total_profit
FROM sale_lines
LEFT JOIN latest_products USING (product_id)
WHERE quantity > 0
GROUP BY ALL
