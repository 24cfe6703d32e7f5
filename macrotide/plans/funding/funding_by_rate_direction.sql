-- uses: funded_companies, series_monthly_levels
WITH rates AS (
    SELECT observation_date, level FROM series_monthly_levels WHERE area_code = 'USA'
        AND indicator = 'interest_rate_10yr'
)
SELECT CASE sign(now.level - ago.level) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat'
    ELSE 'unknown' END
        AS rate_direction,
    gics_sector, count(*) AS company_count, sum(funding_total_usd)::BIGINT AS total_funding_usd,
    total_funding_usd / sum(total_funding_usd) OVER (PARTITION BY rate_direction) AS funding_share
FROM funded_companies
LEFT JOIN rates now ON now.observation_date = date_trunc('month', funded_on)
LEFT JOIN rates ago ON ago.observation_date = date_trunc('month', funded_on) - INTERVAL 1 YEAR
GROUP BY rate_direction, gics_sector
