SELECT executed_at::DATE AS log_date, count(*) AS entries, count(*) FILTER (status = 'FAILED') AS failures,
    min(log_id) AS first_log_id, max(log_id) AS last_log_id, 1::BIGINT AS data_files
FROM load_log GROUP BY log_date
