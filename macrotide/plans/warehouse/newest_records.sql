-- uses: export_records
SELECT * EXCLUDE (export_id, line_no, exported_at) REPLACE (
    (SELECT min(gics_sector) FROM market_gics m WHERE rtrim(m.market, ' ') = trim(r.market, ' ')) AS gics_sector)
FROM export_records r
WHERE permalink IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1
