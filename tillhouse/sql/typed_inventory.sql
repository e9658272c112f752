SELECT i.* REPLACE (t.value AS event_timestamp)
FROM inventory_events i
LEFT JOIN time_texts t ON t.text = i.event_timestamp
