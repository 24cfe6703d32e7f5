-- uses: home_companies, event_years
SELECT gics_sector, if(year IS NULL, 'calm', 'crisis') AS climate, count(*) AS company_count,
    count(*) FILTER (status IN ('operating', 'acquired', 'closed')) AS known_outcomes,
    count(*) FILTER (status = 'acquired') / nullif(known_outcomes, 0) AS acquired_rate,
    count(*) FILTER (status = 'closed') / nullif(known_outcomes, 0) AS closed_rate,
    median(funding_total_usd) FILTER (funding_total_usd > 0) AS median_funding_usd
FROM home_companies LEFT JOIN event_years ON year = funding_year
GROUP BY gics_sector, climate
