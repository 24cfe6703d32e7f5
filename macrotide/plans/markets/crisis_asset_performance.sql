-- uses: series_monthly_levels, named_crises
WITH episodes AS (
    SELECT crisis_event, min(funding_year) AS first_year, max(funding_year) AS last_year
    FROM (SELECT *, funding_year - rank() OVER (PARTITION BY crisis_event ORDER BY funding_year) AS island
        FROM named_crises)
    GROUP BY crisis_event, island
), held AS (
    SELECT *, max(level) OVER (PARTITION BY area_code, indicator, crisis_event, first_year ORDER BY observation_date)
        AS high
    FROM series_monthly_levels JOIN episodes ON year(observation_date) BETWEEN first_year AND last_year
    WHERE level > 0 AND indicator IN ('sp500', 'nasdaq', 'gold', 'dollar_index')
), results AS (
    SELECT area_code, crisis_event, first_year, indicator AS asset, last_year,
        arg_max(level, observation_date) / arg_min(level, observation_date) - 1 AS total_return,
        max(1 - level / high) AS max_drawdown
    FROM held GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, (row_number() OVER (PARTITION BY area_code, crisis_event, first_year ORDER BY total_return DESC, asset))::INT
    AS asset_rank
FROM results
