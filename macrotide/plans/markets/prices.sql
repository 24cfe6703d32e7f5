-- uses: readings
SELECT *, row_number() OVER series AS price_no, lag(value) OVER series AS previous_value,
    lag(observation_date) OVER series AS previous_date, lead(observation_date) OVER series AS next_date,
    max(value) OVER series AS high
FROM readings WHERE value > 0 AND indicator IN ('sp500', 'nasdaq', 'gold', 'dollar_index')
WINDOW series AS (PARTITION BY area_code, indicator ORDER BY observation_date)
