SELECT channel, product_id, (sum(count(*)) OVER (PARTITION BY channel))::BIGINT AS channel_lines,
    count(*) AS lines_estimate
FROM sale_lines
WHERE product_id IS NOT NULL
GROUP BY channel, product_id
QUALIFY 200 * lines_estimate >= channel_lines
