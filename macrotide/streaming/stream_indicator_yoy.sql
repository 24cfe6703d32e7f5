-- uses: readings
WITH latest AS (
    SELECT area_code, indicator, max(observation_date) AS latest_date, arg_max(value, observation_date) AS latest_value
    FROM readings GROUP BY ALL
), paired AS (
    SELECT latest.*, arg_max(value, observation_date) AS prior_value
    FROM latest LEFT JOIN readings r ON r.area_code = latest.area_code AND r.indicator = latest.indicator
        AND date_trunc('month', observation_date) = date_trunc('month', latest_date) - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT *, (latest_value - prior_value) / nullif(prior_value, 0) AS yoy FROM paired
