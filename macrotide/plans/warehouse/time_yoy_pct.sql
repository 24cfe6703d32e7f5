-- uses: series_monthly_levels, grains, calendar_periods
WITH ends AS (
    SELECT area_code, indicator AS measure, grain, date_trunc(grain, observation_date)::DATE AS period,
        arg_max(level, observation_date) AS value
    FROM series_monthly_levels, grains
    WHERE indicator IN ('cpi', 'interest_rate_10yr', 'sp500', 'gold', 'nasdaq')
    GROUP BY ALL
), paired AS (
    SELECT area_code, measure, grain, period, now.value AS current_value, prior.value AS prior_year
    FROM ends now
    FULL JOIN (SELECT * REPLACE ((period + INTERVAL 1 YEAR)::DATE AS period) FROM ends) prior
        USING (area_code, measure, grain, period)
)
SELECT *, (coalesce(current_value, 0) - prior_year) / nullif(prior_year, 0) AS yoy
FROM paired SEMI JOIN calendar_periods USING (grain, period)
