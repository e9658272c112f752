SELECT transaction_date, store_id, product_id, sum(quantity)::BIGINT AS total_quantity_sold,
    sum(revenue) AS total_revenue, count(*) AS transaction_count, max(_ingested_at) AS last_ingested_at
FROM sale_lines
GROUP BY ALL
