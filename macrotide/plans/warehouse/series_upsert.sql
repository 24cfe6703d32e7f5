-- uses: series_current_readings, stream_series_readings
SELECT area_code, indicator, observation_date,
    if(old.fetched_at IS NULL OR new.fetched_at >= old.fetched_at, new.value, old.value) AS value,
    greatest(old.fetched_at, new.fetched_at) AS fetched_at,
    CASE WHEN old.fetched_at IS NULL THEN 'inserted'
        WHEN new.fetched_at >= old.fetched_at AND new.value IS DISTINCT FROM old.value THEN 'updated'
        ELSE 'unchanged' END AS change
FROM series_current_readings old FULL JOIN stream_series_readings new USING (area_code, indicator, observation_date)
