SELECT r.* REPLACE (
    d.value AS return_date,
    IF(regexp_full_match(quantity, ' *[+-]?\d+ *'), TRY_CAST(quantity AS INTEGER), NULL) AS quantity
)
FROM store_returns r
LEFT JOIN date_texts d ON d.text = r.return_date
