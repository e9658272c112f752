SELECT o.* REPLACE (d.value AS transaction_date, s.value AS stock_date, t.value AS event_timestamp), o AS raw
FROM order_events o
LEFT JOIN date_texts d ON d.text = o.transaction_date
LEFT JOIN date_texts s ON s.text = o.stock_date
LEFT JOIN time_texts t ON t.text = o.event_timestamp
