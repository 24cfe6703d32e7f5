-- uses: series_upsert, series_monthly_levels, month_spine_load
WITH matched AS (
    SELECT area_code, indicator, month_date, arg_max(value, observation_date) AS new_level
    FROM series_upsert
    JOIN month_spine_load ON date_trunc('quarter', observation_date) = date_trunc('quarter', month_date)
    WHERE value IS NOT NULL AND (observation_date = month_date OR indicator = 'federal_interest_payments')
    GROUP BY ALL
), rebuilt AS (
    SELECT area_code, indicator, month_date AS observation_date, new_level
    FROM (SELECT * FROM (SELECT DISTINCT area_code, indicator FROM matched), month_spine_load)
    ASOF JOIN matched USING (area_code, indicator, month_date)
)
SELECT area_code, indicator, observation_date, level AS old_level, new_level
FROM series_monthly_levels FULL JOIN rebuilt USING (area_code, indicator, observation_date)
WHERE level IS DISTINCT FROM new_level
