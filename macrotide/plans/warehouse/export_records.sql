WITH split AS (
    SELECT export_id, line_no, exported_at, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM (SELECT DISTINCT * FROM company_export_lines)
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){18}')
)
SELECT export_id, line_no, exported_at, f[1] AS permalink, f[2] AS name, f[3] AS homepage_url, f[4] AS category_list,
    f[5] AS market, try_cast(f[6] AS BIGINT) AS funding_total_usd, f[7] AS status, f[8] AS country_code,
    f[9] AS state_code, f[10] AS region, f[11] AS city, try_cast(f[12] AS INT) AS funding_rounds, f[13] AS founded_at,
    f[14] AS founded_month, f[15] AS founded_quarter, try_cast(f[16] AS INT) AS founded_year,
    f[17] AS first_funding_at, f[18] AS last_funding_at, NULL::VARCHAR AS gics_sector
FROM split
WHERE (f[6] IS NULL OR regexp_full_match(f[6], '[+-]?[0-9]+') AND funding_total_usd IS NOT NULL)
    AND (f[12] IS NULL OR regexp_full_match(f[12], '[+-]?[0-9]+') AND funding_rounds IS NOT NULL)
    AND (f[16] IS NULL OR regexp_full_match(f[16], '[+-]?[0-9]+') AND founded_year IS NOT NULL)
