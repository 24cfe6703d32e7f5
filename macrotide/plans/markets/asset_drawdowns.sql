-- uses: prices
WITH under_water AS (
    SELECT *, price_no - row_number() OVER (PARTITION BY area_code, indicator ORDER BY price_no) AS island
    FROM prices WHERE value < high AND indicator <> 'dollar_index'
)
SELECT area_code, indicator, min(previous_date) AS peak_date, arg_min(previous_value, price_no) AS peak_value,
    first(observation_date ORDER BY value, price_no) AS trough_date, min(value) AS trough_value,
    1 - trough_value / peak_value AS depth, last(next_date ORDER BY price_no) AS recovery_date
FROM under_water GROUP BY area_code, indicator, island
