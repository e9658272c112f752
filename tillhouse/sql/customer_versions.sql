SELECT * EXCLUDE (snapshot_at, document), snapshot_at AS __start_at,
    lead(snapshot_at) OVER (PARTITION BY customer_id ORDER BY snapshot_at) AS __end_at
FROM (
    SELECT * FROM customer_states
    QUALIFY document IS DISTINCT FROM lag(document) OVER (PARTITION BY customer_id ORDER BY snapshot_at)
)
