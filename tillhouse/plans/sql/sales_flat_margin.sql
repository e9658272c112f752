SELECT * EXCLUDE (_source_file, _ingested_at, raw), quantity * product_price AS total_revenue,
    total_revenue * 0.4 AS profit
FROM typed_transactions
WHERE quantity > 0
