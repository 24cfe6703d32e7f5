-- uses: rate_cycle_phases, series_monthly_levels
SELECT p.area_code, start_month, opening.indicator AS asset, end_month, direction,
    closing.level / opening.level - 1 AS total_return,
    pow(closing.level / opening.level, 12 / date_diff('month', start_month, end_month)) - 1 AS annual_return,
    (row_number() OVER (
        PARTITION BY p.area_code, start_month ORDER BY closing.level / opening.level DESC, asset))::INT AS asset_rank
FROM rate_cycle_phases p
JOIN series_monthly_levels opening ON opening.area_code = p.area_code AND opening.observation_date = start_month
JOIN series_monthly_levels closing
    ON closing.area_code = p.area_code AND closing.indicator = opening.indicator
        AND closing.observation_date = end_month
WHERE end_month > start_month AND opening.indicator IN ('sp500', 'nasdaq', 'gold')
    AND opening.level > 0 AND closing.level > 0
