-- uses: export_records
WITH moments AS (
    SELECT permalink, exported_at, status, trim(market, ' ') AS market, funding_total_usd, funding_rounds
    FROM export_records WHERE permalink IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY permalink, exported_at ORDER BY export_id DESC, line_no DESC) = 1
), starts AS (
    SELECT * FROM moments
    QUALIFY (status, market, funding_total_usd, funding_rounds) IS DISTINCT FROM
        lag((status, market, funding_total_usd, funding_rounds)) OVER (PARTITION BY permalink ORDER BY exported_at)
)
SELECT permalink, (row_number() OVER company)::INT AS version_no, status, market, funding_total_usd, funding_rounds,
    exported_at AS valid_from, lead(exported_at) OVER company AS valid_to
FROM starts WINDOW company AS (PARTITION BY permalink ORDER BY exported_at)
