-- uses: readings, month_spine_load
WITH matched AS (
    SELECT area_code, indicator, month_date,
        arg_max(value, observation_date) AS level, max(observation_date) AS source_date
    FROM readings JOIN month_spine_load ON date_trunc('quarter', observation_date) = date_trunc('quarter', month_date)
    WHERE observation_date = month_date OR indicator = 'federal_interest_payments'
    GROUP BY ALL
)
SELECT area_code, indicator, month_date AS observation_date, level, source_date,
    date_diff('month', source_date, month_date)::INT AS age_months
FROM (SELECT * FROM (SELECT DISTINCT area_code, indicator FROM matched), month_spine_load)
ASOF JOIN matched USING (area_code, indicator, month_date)
