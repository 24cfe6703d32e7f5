SELECT procedure_name, date_trunc('hour', executed_at) AS window_start, count(*) AS attempts,
    count(*) FILTER (status = 'FAILED') AS failures, failures / attempts AS failure_rate,
    coalesce(sum(rows_loaded) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_loaded
FROM load_log WHERE executed_at IS NOT NULL GROUP BY procedure_name, window_start
