-- uses: funded_companies, summary_levels
SELECT if(is_sector_subtotal = 1 OR gics_sector IS NULL, 'ALL SECTORS', gics_sector) AS gics_sector,
    if(is_year_subtotal = 1, 'ALL YEARS', year::VARCHAR) AS funding_year,
    count(*) AS company_count, sum(usd)::BIGINT AS total_funding_usd, (sum(usd) // count(*))::BIGINT AS avg_funding_usd,
    max(usd) AS max_funding_usd, min(usd) AS min_funding_usd, avg(funding_rounds) AS avg_funding_rounds,
    count(*) FILTER (status = 'operating') AS still_operating, count(*) FILTER (status = 'acquired') AS acquired,
    count(*) FILTER (status = 'closed') AS closed, summary_levels.*
FROM (SELECT *, funding_total_usd AS usd FROM funded_companies JOIN economic_events ON year = funding_year),
    summary_levels
GROUP BY ALL
