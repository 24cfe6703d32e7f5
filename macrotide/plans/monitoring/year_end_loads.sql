SELECT row_number() OVER (ORDER BY executed_at DESC, log_id DESC) AS report_row,
    log_id, table_name, status, rows_loaded, error_message, executed_at
FROM load_log WHERE executed_at >= DATE '2025-12-30'
