WITH returned AS (
    SELECT transaction_id, product_id, sum(quantity)::BIGINT AS units_returned, min(return_date) AS first_return_date
    FROM typed_returns
    WHERE quantity > 0
    GROUP BY ALL
), matched AS (
    SELECT r.*, coalesce(sum(quantity), 0)::BIGINT AS units_sold, min(transaction_date) AS sale_date
    FROM returned r
    LEFT JOIN typed_transactions t ON t.transaction_id = r.transaction_id AND t.product_id = r.product_id
        AND quantity > 0
    GROUP BY ALL
)
SELECT *, CASE WHEN transaction_id IS NULL THEN 'no_receipt' WHEN units_sold = 0 THEN 'not_sold'
    WHEN first_return_date < sale_date THEN 'before_sale'
    WHEN units_returned > units_sold THEN 'excess' ELSE 'ok' END AS verdict
FROM matched
