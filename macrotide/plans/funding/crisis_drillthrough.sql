-- uses: mart_crisis_funding
SELECT crisis_event, gics_sector, status, count(*) AS company_count, sum(funding_total_usd)::BIGINT AS total_funding_usd
FROM mart_crisis_funding GROUP BY ALL
