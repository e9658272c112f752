WITH changes AS (
    SELECT *, {'price': product_retail_price, 'cost': product_cost} AS terms FROM product_states
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY product_id ORDER BY snapshot_at)
)
SELECT product_id, snapshot_at AS valid_from, lead(snapshot_at) OVER product AS valid_to, product_retail_price,
    product_cost, lag(product_retail_price) OVER product AS previous_price
FROM changes
WINDOW product AS (PARTITION BY product_id ORDER BY snapshot_at)
