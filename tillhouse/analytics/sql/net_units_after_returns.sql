WITH movements AS (
    SELECT product_id, sales_month, quantity AS sold, 0 AS returned FROM purchases
    UNION ALL
    SELECT product_id, date_trunc('month', return_date)::DATE, 0, quantity FROM typed_returns
    WHERE quantity > 0 AND return_date IS NOT NULL
)
SELECT product_id, sales_month, sum(sold)::BIGINT AS units_sold, sum(returned)::BIGINT AS units_returned,
    units_sold - units_returned AS net_units, units_returned / nullif(units_sold, 0) AS return_rate
FROM movements
GROUP BY product_id, sales_month
