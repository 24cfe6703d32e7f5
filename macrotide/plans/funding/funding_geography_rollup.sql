-- uses: dated_companies, event_years
SELECT depth::INT AS depth, if(depth > 0, country_code, NULL) AS country_code,
    if(depth > 1, state_code, NULL) AS state_code, if(depth > 2, region, NULL) AS region,
    if(depth > 3, city, NULL) AS city,
    count(*) AS company_count, count(DISTINCT permalink) AS distinct_companies,
    sum(funding_total_usd)::BIGINT AS total_funding_usd,
    sum(if(year IS NULL, 0, funding_total_usd))::BIGINT AS crisis_funding_usd
FROM dated_companies LEFT JOIN event_years ON year = funding_year, range(5) AS depths(depth)
WHERE funding_total_usd > 0
GROUP BY ALL
