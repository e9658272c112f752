WITH lines AS (
    SELECT {'time': _ingested_at, 'file': _source_file} AS arrival, transaction_date, [
        transaction_id, raw.transaction_date, store_id::VARCHAR, product_id::VARCHAR, customer_id::VARCHAR,
        raw.quantity, raw.product_price
    ] AS line
    FROM typed_transactions
), loads AS (
    SELECT arrival, count(*) AS row_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
        list_sort(list(DISTINCT line)) AS content
    FROM lines
    GROUP BY arrival
), credited AS (
    SELECT DISTINCT arrival, line, min(arrival) OVER (PARTITION BY line) AS earliest FROM lines
), resent AS (
    SELECT c.arrival, earliest
    FROM credited c
    JOIN (SELECT arrival, len(content) AS size FROM loads) own ON own.arrival = c.arrival
    JOIN (SELECT arrival, len(content) AS size FROM loads) other ON other.arrival = earliest
    WHERE earliest < c.arrival
    GROUP BY c.arrival, earliest, own.size, other.size
    HAVING 2 * count(*) > greatest(own.size, other.size)
), matched AS (
    SELECT *, coalesce(nullif(min(arrival) OVER (PARTITION BY content), arrival), earliest) AS original
    FROM loads LEFT JOIN resent USING (arrival)
)
SELECT arrival.file AS source_file, arrival.time AS loaded_at, original.file AS original_file,
    original.time AS original_loaded_at, row_count, first_date, last_date
FROM matched
WHERE original IS NOT NULL
