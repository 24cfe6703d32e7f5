-- uses: series_monthly_levels, month_spine_load
SELECT area_code, observation_date,
    max(level) FILTER (indicator = 'cpi') AS cpi,
    max(level) FILTER (indicator = 'interest_rate_10yr') AS interest_rate_10yr,
    max(level) FILTER (indicator = 'sp500') AS sp500,
    max(level) FILTER (indicator = 'gold') AS gold,
    max(level) FILTER (indicator = 'nasdaq') AS nasdaq,
    max(level) FILTER (indicator = 'debt_to_gdp') AS debt_to_gdp,
    max(level) FILTER (indicator = 'dollar_index') AS dollar_index,
    max(level) FILTER (indicator = 'federal_interest_payments') AS federal_interest_payments
FROM (
    SELECT area_code, month_date AS observation_date
    FROM (SELECT DISTINCT area_code FROM series_observations), month_spine_load
) LEFT JOIN series_monthly_levels USING (area_code, observation_date)
GROUP BY ALL
