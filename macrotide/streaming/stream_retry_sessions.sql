WITH paused AS (
    SELECT *, executed_at > lag(executed_at) OVER (PARTITION BY table_name ORDER BY executed_at, log_id)
        + INTERVAL 30 MINUTE AS opens
    FROM load_log WHERE table_name IS NOT NULL AND executed_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY table_name ORDER BY executed_at, log_id) AS session_no
    FROM paused
)
SELECT table_name, min(executed_at) AS session_start, max(executed_at) AS session_end, count(*) AS attempts,
    count(*) FILTER (status = 'FAILED') AS failures, last(status ORDER BY executed_at, log_id) AS final_status
FROM numbered GROUP BY table_name, session_no
