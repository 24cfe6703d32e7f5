WITH judged AS (
    SELECT log_id, procedure_name, table_name, executed_at, rows_loaded,
        quantile_disc(rows_loaded, 0.5) OVER recent AS usual_rows
    FROM load_log
    WHERE status = 'SUCCESS' AND COLUMNS(['procedure_name', 'table_name', 'rows_loaded', 'executed_at']) IS NOT NULL
    WINDOW recent AS (
        PARTITION BY procedure_name, table_name ORDER BY executed_at, log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 7
)
SELECT *, CASE WHEN 2 * rows_loaded::HUGEINT < usual_rows THEN 'low'
    WHEN rows_loaded > 2 * usual_rows::HUGEINT THEN 'high' END AS anomaly
FROM judged WHERE anomaly IS NOT NULL
