-- uses: funded_companies, event_years
WITH shares AS (
    SELECT funding_year, gics_sector, count(*) AS company_count, sum(funding_total_usd)::BIGINT AS total_funding_usd,
        total_funding_usd / sum(total_funding_usd) OVER (PARTITION BY funding_year) AS funding_share,
        (rank() OVER (PARTITION BY funding_year ORDER BY total_funding_usd DESC))::INT AS sector_rank
    FROM funded_companies GROUP BY funding_year, gics_sector
)
SELECT now.*, ago.funding_share AS prior_share, ago.sector_rank AS prior_rank,
    now.funding_year IN (FROM event_years) AS is_event_year
FROM shares now
LEFT JOIN shares ago ON ago.gics_sector IS NOT DISTINCT FROM now.gics_sector AND ago.funding_year = now.funding_year - 1
