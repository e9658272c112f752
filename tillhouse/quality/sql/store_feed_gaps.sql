WITH trading AS (
    SELECT DISTINCT store_id, transaction_date AS day, true AS traded FROM typed_transactions
    WHERE store_id IS NOT NULL AND transaction_date BETWEEN DATE '2025-01-01' - 182 AND DATE '2025-12-31'
), open_days AS (
    SELECT store_id, unnest(generate_series(min(day) + 1, DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM trading
    GROUP BY store_id
), numbered AS (
    SELECT *, count(traded) OVER (store ORDER BY day) AS run, count(*) OVER store AS days,
        count(*) FILTER (WHERE traded IS NULL) OVER store AS silent_days
    FROM open_days LEFT JOIN trading USING (store_id, day)
    WINDOW store AS (PARTITION BY store_id)
), silent AS (
    -- Each day of a run is judged by all days but itself and the rest of the run.
    SELECT *, row_number() OVER (PARTITION BY store_id, run ORDER BY day DESC) AS unseen
    FROM numbered
    WHERE traded IS NULL
)
SELECT store_id, min(day) AS first_missing, max(day) AS last_missing, count(*)::INTEGER AS missing_days,
    product((silent_days - unseen + 0.05) / (days - unseen + 0.1)) AS chance
FROM silent
GROUP BY store_id, run
HAVING chance < 0.001 AND last_missing >= DATE '2025-01-01'
