-- uses: series_monthly_levels
WITH directed AS (
    SELECT now.area_code, now.observation_date AS month, now.level,
        last_value(CASE WHEN now.level > ago.level THEN 'rising' WHEN now.level < ago.level THEN 'falling' END
            IGNORE NULLS) OVER (PARTITION BY now.area_code ORDER BY now.observation_date) AS direction
    FROM series_monthly_levels now
    LEFT JOIN series_monthly_levels ago ON ago.area_code = now.area_code AND ago.indicator = now.indicator
        AND ago.observation_date = now.observation_date - INTERVAL 1 YEAR
    WHERE now.indicator = 'interest_rate_10yr'
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY month)
        - row_number() OVER (PARTITION BY area_code, direction ORDER BY month) AS island
    FROM directed WHERE direction IS NOT NULL
)
SELECT area_code, min(month) AS start_month, max(month) AS end_month, direction, count(*)::INT AS months,
    arg_min(level, month) AS start_rate, arg_max(level, month) AS end_rate,
    min(level) AS low_rate, max(level) AS high_rate
FROM islands GROUP BY area_code, direction, island
