-- Every text in a date column that is a valid date.
SELECT text, TRY_CAST(text AS DATE) AS value
FROM (
    SELECT transaction_date AS text FROM pos_transactions
    UNION SELECT transaction_date FROM order_events
    UNION SELECT stock_date FROM order_events
    UNION SELECT return_date FROM store_returns
    UNION SELECT calendar_date FROM calendar_days
)
WHERE length(text) = 10 AND CAST(TRY_CAST(text AS DATE) AS VARCHAR) = text
