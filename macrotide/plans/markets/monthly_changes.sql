-- uses: series_monthly_levels
SELECT now.area_code, now.indicator, now.observation_date AS month,
    CASE WHEN now.indicator = 'interest_rate_10yr' THEN now.level - ago.level
        WHEN now.level > 0 AND ago.level > 0 THEN ln(now.level / ago.level) END AS change
FROM series_monthly_levels now
JOIN series_monthly_levels ago ON ago.area_code = now.area_code AND ago.indicator = now.indicator
    AND ago.observation_date = now.observation_date - INTERVAL 1 MONTH
WHERE change IS NOT NULL
