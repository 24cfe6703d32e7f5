-- uses: static_series_load, readings
WITH compared AS (
    SELECT area_code, indicator, observation_date,
        abs(copied.value - live.value) AS gap, if(live.value = 0, sign(gap), gap / abs(live.value)) AS difference
    FROM static_series_load copied LEFT JOIN readings live USING (area_code, indicator, observation_date)
    WHERE copied.value IS NOT NULL
), live_ends AS (
    SELECT area_code, indicator, max(observation_date) AS last_live_date FROM readings GROUP BY ALL
)
SELECT area_code, indicator, count(*) AS static_readings, count(difference) AS compared_readings,
    avg(difference) AS mean_difference, max(difference) AS max_difference, max(gap) AS max_absolute_difference,
    max(observation_date) AS last_static_date,
    (max(last_live_date) - last_static_date)::INT AS days_behind
FROM compared LEFT JOIN live_ends USING (area_code, indicator)
GROUP BY area_code, indicator
