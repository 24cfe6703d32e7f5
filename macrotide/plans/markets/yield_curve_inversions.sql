-- uses: series_monthly_levels, event_years
WITH spreads AS (
    SELECT area_code, observation_date AS month,
        if(greatest(long.age_months, short.age_months) <= 6, long.level - short.level, NULL) AS spread,
        row_number() OVER (PARTITION BY area_code ORDER BY observation_date) AS month_no
    FROM series_monthly_levels long JOIN series_monthly_levels short USING (area_code, observation_date)
    WHERE long.indicator = 'interest_rate_10yr' AND short.indicator = 'policy_rate'
), spells AS (
    SELECT area_code, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS months,
        min(spread) AS deepest_spread
    FROM (SELECT *, month_no - rank() OVER (PARTITION BY area_code ORDER BY month) AS island
        FROM spreads WHERE spread < 0)
    GROUP BY area_code, island
), shares AS (
    SELECT * FROM series_monthly_levels WHERE indicator = 'sp500' AND level > 0 AND age_months <= 6
)
SELECT spells.*, later.level / now.level - 1 AS share_return,
    year(start_month) + 1 IN (FROM event_years) AS event_next_year
FROM spells
LEFT JOIN shares now ON now.area_code = spells.area_code AND now.observation_date = start_month
LEFT JOIN shares later ON later.area_code = spells.area_code AND later.observation_date = start_month + INTERVAL 1 YEAR
