WITH tiers AS (
    SELECT customer_id, snapshot_at, member_card FROM customer_states
    WINDOW customer AS (PARTITION BY customer_id ORDER BY snapshot_at)
    QUALIFY row_number() OVER customer = 1 OR member_card IS DISTINCT FROM lag(member_card) OVER customer
), moves AS (
    SELECT snapshot_at, lag(member_card) OVER customer AS from_card, member_card AS to_card,
        lag(snapshot_at) OVER customer AS held_since
    FROM tiers
    WINDOW customer AS (PARTITION BY customer_id ORDER BY snapshot_at)
)
SELECT date_trunc('month', timezone('UTC', snapshot_at))::DATE AS change_month, from_card, to_card, count(*) AS moves,
    avg((epoch_us(snapshot_at) - epoch_us(held_since)) / 8.64e10) AS mean_days_held
FROM moves
WHERE held_since IS NOT NULL
GROUP BY ALL
