WITH candidates AS (
    SELECT area_code, year, sector, return_pct, 'feed' AS source, published_at, return_id FROM sector_returns
    UNION ALL SELECT 'USA', year, sector, return_pct, 'curated', NULL, NULL FROM sector_performance
), typed AS (
    SELECT * EXCLUDE (return_pct), try_cast(return_pct AS DOUBLE) AS return_pct, (
        SELECT min(gics_sector) FROM sector_aliases WHERE trim(sector, ' ') = trim(candidates.sector, ' ')
    ) AS gics_sector
    FROM candidates
    WHERE regexp_full_match(trim(candidates.return_pct, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT area_code, year, gics_sector, return_pct, source
FROM typed WHERE year NOTNULL AND gics_sector NOTNULL AND isfinite(return_pct)
QUALIFY 1 = row_number() OVER (
    PARTITION BY area_code, year, gics_sector ORDER BY source, published_at DESC, return_id DESC, return_pct)
