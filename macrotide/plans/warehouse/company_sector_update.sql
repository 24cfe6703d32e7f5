WITH lookup AS (
    SELECT rtrim(market, ' ') AS market_key, min(gics_sector) AS sector FROM market_gics GROUP BY ALL
)
SELECT companies.* REPLACE (if(market_key IS NULL, gics_sector, sector) AS gics_sector),
    market_key IS NOT NULL AS matched
FROM companies LEFT JOIN lookup ON market_key = trim(market, ' ')
