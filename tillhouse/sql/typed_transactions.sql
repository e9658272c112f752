SELECT t.* REPLACE (
    d.value AS transaction_date,
    IF(regexp_full_match(quantity, ' *[+-]?\d+ *'), TRY_CAST(quantity AS INTEGER), NULL) AS quantity,
    IF(regexp_full_match(product_price, ' *[+-]?\d+(\.\d+)? *'), TRY_CAST(product_price AS DOUBLE), NULL)
        AS product_price
), t AS raw
FROM pos_transactions t
LEFT JOIN date_texts d ON d.text = t.transaction_date
