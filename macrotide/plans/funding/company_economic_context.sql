-- uses: dated_companies, indicator_panel, month_spine_load
WITH located AS (
    SELECT permalink, name, funding_total_usd,
        CASE WHEN region IN (SELECT area_code FROM series_observations) THEN region
            WHEN country_code IN (SELECT area_code FROM series_observations) THEN country_code END AS area_code,
        date_trunc('month', funded_on)::DATE AS funding_month
    FROM dated_companies
)
SELECT located.*, past.cpi, past.interest_rate_10yr, past.sp500,
    CASE WHEN past.cpi > 0 AND latest.cpi > 0 THEN funding_total_usd * latest.cpi / past.cpi END AS real_funding_usd
FROM located
LEFT JOIN indicator_panel past ON past.area_code = located.area_code AND past.observation_date = funding_month
LEFT JOIN (FROM indicator_panel WHERE observation_date = (SELECT max(month_date) FROM month_spine_load)) latest
    ON latest.area_code = located.area_code
