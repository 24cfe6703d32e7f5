WITH attempts AS (
    SELECT *, row_number() OVER history AS attempt_no, lead(executed_at) OVER history AS next_at
    FROM load_log WHERE table_name IS NOT NULL AND executed_at IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    WINDOW history AS (PARTITION BY table_name ORDER BY executed_at, log_id)
), islands AS (
    SELECT *, attempt_no - row_number() OVER (PARTITION BY table_name ORDER BY attempt_no) AS island
    FROM attempts WHERE status = 'FAILED'
)
SELECT table_name, arg_min(log_id, attempt_no) AS first_log_id, min(executed_at) AS started_at,
    max(executed_at) AS last_failed_at, count(*) AS failures, last(next_at ORDER BY attempt_no) AS recovered_at,
    date_diff('second', started_at, recovered_at) AS outage_seconds
FROM islands GROUP BY table_name, island
