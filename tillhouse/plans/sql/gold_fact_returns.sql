SELECT return_date, store_id, product_id, sum(quantity)::BIGINT AS total_quantity_returned,
    sum(quantity * unit_refund) AS total_refund, count(*) AS return_count,
    count(*) - count(unit_refund) AS unpriced_returns
FROM typed_returns
LEFT JOIN (
    SELECT transaction_id, product_id, sum(quantity * product_price) / sum(quantity) AS unit_refund
    FROM typed_transactions
    WHERE quantity > 0 AND product_price IS NOT NULL
    GROUP BY ALL
) USING (transaction_id, product_id)
GROUP BY ALL
