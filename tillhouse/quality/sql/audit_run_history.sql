WITH runs AS (
    SELECT job_name, logged_at AS started_at, lead(logged_at) OVER (PARTITION BY job_name ORDER BY logged_at)
        AS next_start
    FROM (SELECT DISTINCT job_name, logged_at FROM audit_log WHERE status = 'STARTED')
)
SELECT r.job_name, started_at, coalesce(min(status), 'UNFINISHED') AS outcome, max(logged_at) AS ended_at,
    (epoch_us(max(logged_at)) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    sum(IF(status = 'SUCCESS', records_processed, 0))::BIGINT AS records_processed,
    last(error_message ORDER BY logged_at, error_message NULLS FIRST) FILTER (WHERE status = 'FAILED') AS error_message
FROM runs r
LEFT JOIN (SELECT DISTINCT * FROM audit_log WHERE status IN ('SUCCESS', 'FAILED')) o
    ON o.job_name = r.job_name AND logged_at >= started_at AND logged_at < coalesce(next_start, 'infinity')
GROUP BY r.job_name, started_at
