-- uses: readings, month_spine_load, series_monthly_levels
SELECT g.area_code, g.indicator, month_date AS observation_date, r.observation_date AS asof_date,
    r.value AS asof_value, level AS panel_level, level IS NULL OR level <> r.value AS differs
FROM (SELECT * FROM (SELECT DISTINCT area_code, indicator FROM readings), month_spine_load) g
ASOF JOIN readings r ON g.area_code = r.area_code AND g.indicator = r.indicator AND month_date >= r.observation_date
LEFT JOIN series_monthly_levels l
    ON g.area_code = l.area_code AND g.indicator = l.indicator AND month_date = l.observation_date
