WITH totals AS (
    SELECT store_id, sales_month, product_id, sum(quantity)::BIGINT AS units, round(sum(revenue), 4) AS revenue
    FROM sale_lines
    WHERE sales_month IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sales_month,
    (row_number() OVER (PARTITION BY store_id, sales_month ORDER BY revenue DESC, product_id))::INTEGER AS product_rank,
    product_id, product_name, units, revenue
FROM totals
LEFT JOIN latest_products USING (product_id)
WHERE revenue IS NOT NULL
QUALIFY product_rank <= 5
