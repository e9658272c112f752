SELECT channel, sale_id, transaction_date, store_id, product_id, quantity, unit_price AS price,
    product_cost AS unit_cost,
    revenue AS total_revenue, quantity * product_cost AS total_cost, revenue - total_cost AS profit,
    CASE WHEN revenue > 0 THEN 100 * profit / revenue ELSE 0 END AS profit_margin_pct
FROM sale_lines
LEFT JOIN latest_products USING (product_id)
WHERE quantity > 0
