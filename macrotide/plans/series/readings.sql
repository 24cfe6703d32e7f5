-- uses: series_current_readings
SELECT area_code, indicator, observation_date, value FROM series_current_readings WHERE value IS NOT NULL
