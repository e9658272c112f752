-- Every text in a time column that is a valid time.
SELECT text, TRY_CAST(text || IF(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ) AS value
FROM (SELECT event_timestamp AS text FROM order_events UNION SELECT event_timestamp FROM inventory_events)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    AND value IS NOT NULL
