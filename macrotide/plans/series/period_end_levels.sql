-- uses: measure_per_date_sum, grains
SELECT area_code, grain, date_trunc(grain, observation_date)::DATE AS period, measure,
    max(observation_date) AS last_date, arg_max(value, observation_date) AS value
FROM measure_per_date_sum, grains
WHERE measure IN ('cpi', 'gold', 'sp500', 'nasdaq')
GROUP BY ALL
