WITH RECURSIVE total AS (
    SELECT count(DISTINCT transaction_id) AS n FROM basket_items
), occurrences (itemset, transaction_id) AS (
    SELECT DISTINCT []::BIGINT[], transaction_id FROM basket_items
    UNION ALL
    SELECT list_append(itemset, product_id), transaction_id
    FROM occurrences
    JOIN basket_items USING (transaction_id)
    WHERE coalesce(product_id > itemset[-1], true)
    QUALIFY count(*) OVER (PARTITION BY itemset, product_id) >= (SELECT greatest(5, n / 1000) FROM total)
)
SELECT array_to_string(itemset, ',') AS product_ids, len(itemset)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM occurrences
WHERE len(itemset) > 0
GROUP BY itemset
