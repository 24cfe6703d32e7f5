-- uses: series_monthly_levels
SELECT area_code, held.indicator AS asset, observation_date, first(observation_date) OVER history AS base_month,
    100 * held.level / first(held.level) OVER history AS nominal_index,
    nominal_index * first(prices.level) OVER history / prices.level AS real_index
FROM series_monthly_levels held JOIN series_monthly_levels prices USING (area_code, observation_date)
WHERE held.indicator IN ('sp500', 'nasdaq', 'gold') AND prices.indicator = 'cpi' AND held.level > 0 AND prices.level > 0
WINDOW history AS (PARTITION BY area_code, held.indicator ORDER BY observation_date)
