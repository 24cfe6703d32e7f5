-- uses: prices
SELECT area_code, indicator, observation_date, ln(value / previous_value) AS log_return,
    count(*) OVER last_year AS window_readings, avg(value) OVER last_year AS moving_average,
    stddev_samp(ln(value / previous_value)) OVER last_year AS volatility
FROM prices
WINDOW last_year AS (PARTITION BY area_code, indicator ORDER BY observation_date RANGE INTERVAL 364 DAY PRECEDING)
