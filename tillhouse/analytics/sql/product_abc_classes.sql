WITH totals AS (
    SELECT product_id, round(sum(revenue), 4) AS revenue FROM purchases WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER better AS revenue_rank,
    coalesce(sum(revenue) OVER better, 0) / sum(revenue) OVER () AS share_before,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM totals
WHERE revenue > 0
WINDOW better AS (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
