-- uses: series_current_readings, stream_series_readings, series_api_landing, static_series_load
WITH versions AS (
    SELECT area_code, indicator, observation_date, value, 'fetch' AS feed, fetch_id AS source_id, fetched_at
    FROM series_current_readings
    UNION ALL
    SELECT area_code, indicator, observation_date, value, 'response', response_id, fetched_at
    FROM stream_series_readings
), live AS (
    SELECT area_code, indicator FROM series_observations UNION SELECT area_code, indicator FROM series_api_landing
)
SELECT * FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY area_code, indicator, observation_date ORDER BY fetched_at DESC, feed = 'fetch')
UNION ALL
SELECT area_code, indicator, observation_date, value, 'static', NULL, NULL
FROM static_series_load ANTI JOIN live USING (area_code, indicator)
