-- uses: readings, grains
SELECT area_code, indicator, grain, date_trunc(grain, observation_date)::DATE AS period, count(*) AS readings,
    arg_min(value, observation_date) AS open_value, max(value) AS high_value, min(value) AS low_value,
    arg_max(value, observation_date) AS close_value, avg(value) AS mean_value, max(observation_date) AS close_date
FROM readings, grains
GROUP BY ALL
