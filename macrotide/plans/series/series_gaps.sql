-- uses: readings
WITH pairs AS (
    SELECT area_code, indicator, lag(observation_date) OVER series AS date_before, observation_date AS date_after,
        lag(value) OVER series AS value_before, value AS value_after
    FROM readings WINDOW series AS (PARTITION BY area_code, indicator ORDER BY observation_date)
)
SELECT *, date_diff(
    CASE indicator WHEN 'debt_to_gdp' THEN 'quarter' WHEN 'federal_interest_payments' THEN 'year' ELSE 'month' END,
    date_before, date_after)::INT - 1 AS missing_periods
FROM pairs WHERE missing_periods > 0
