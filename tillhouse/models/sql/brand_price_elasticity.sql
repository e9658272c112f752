WITH centred AS (
    SELECT product_brand, product_id, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM purchases
    JOIN latest_products USING (product_id)
    WHERE unit_price > 0 AND product_brand IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT product_brand, count(*) AS line_count, count(DISTINCT product_id) AS products,
    CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
