-- uses: readings, static_series_load
SELECT *, 'live' AS source FROM readings
UNION ALL
SELECT *, 'static' FROM static_series_load ANTI JOIN series_observations USING (area_code, indicator)
WHERE value IS NOT NULL
