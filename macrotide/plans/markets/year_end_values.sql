-- uses: readings
SELECT area_code, indicator, year(observation_date)::INT AS year, arg_max(value, observation_date) AS value
FROM readings GROUP BY ALL
