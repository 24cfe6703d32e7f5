-- uses: curated_returns, sector_funding_rotation
WITH listed AS (
    SELECT year, first(sector ORDER BY gain DESC, sector) AS best_sector, max(gain) AS best_return_pct,
        first(sector ORDER BY gain, sector) AS worst_sector, min(gain) AS worst_return_pct
    FROM curated_returns GROUP BY year
)
SELECT listed.*, coalesce(sum(r.total_funding_usd), 0)::BIGINT AS total_funding_usd,
    first(gics_sector ORDER BY r.total_funding_usd DESC, gics_sector)
        FILTER (gics_sector IS NOT NULL) AS top_funded_sector,
    max(r.total_funding_usd) FILTER (gics_sector IS NOT NULL) AS top_funding_usd
FROM listed LEFT JOIN sector_funding_rotation r ON funding_year = year
GROUP BY ALL
