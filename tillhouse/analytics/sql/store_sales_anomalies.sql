WITH days AS (
    SELECT store_id, transaction_date, isodow(transaction_date) AS weekday, sum(quantity)::BIGINT AS units
    FROM purchases
    WHERE store_id IS NOT NULL
    GROUP BY ALL
), peers AS (
    SELECT store_id, weekday, median(units::DOUBLE) AS median_units, mad(units::DOUBLE) AS median_deviation
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT store_id, transaction_date, units, median_units, median_deviation,
    IF(units > median_units, 'high', 'low') AS direction
FROM days
JOIN peers USING (store_id, weekday)
WHERE median_deviation > 0 AND abs(units - median_units) > 5 * median_deviation
