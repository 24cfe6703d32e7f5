WITH loaded AS (
    SELECT table_name, count(*) AS attempts, last(status ORDER BY executed_at, log_id) AS last_status,
        max(executed_at) FILTER (status = 'SUCCESS') AS last_success_at,
        last(rows_loaded ORDER BY executed_at, log_id) FILTER (status = 'SUCCESS') AS last_rows_loaded
    FROM load_log WHERE executed_at IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT source_table AS table_name, min(source) AS source FROM data_sources GROUP BY ALL
)
SELECT table_name, listed.table_name IS NOT NULL AS in_catalog, source, coalesce(attempts, 0) AS attempts,
    last_status, last_success_at, last_rows_loaded,
    last_success_at IS NULL OR last_success_at + INTERVAL 24 HOUR < (SELECT max(executed_at) FROM load_log) AS is_stale
FROM loaded FULL JOIN listed USING (table_name) WHERE table_name IS NOT NULL
