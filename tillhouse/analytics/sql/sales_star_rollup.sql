SELECT CASE WHEN grouping(product_brand) = 0 THEN 'brand' WHEN grouping(store_region) = 0 THEN 'region'
        WHEN grouping(sales_month) = 0 THEN 'month' ELSE 'total' END AS grain,
    sales_month, store_region, product_brand, sum(quantity)::BIGINT AS total_quantity_sold,
    sum(revenue) AS total_revenue, count(*) AS transaction_count
FROM sale_lines
LEFT JOIN latest_stores USING (store_id)
LEFT JOIN latest_products USING (product_id)
GROUP BY ROLLUP (sales_month, store_region, product_brand)
