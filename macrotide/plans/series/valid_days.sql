SELECT DISTINCT try_cast(observation_date AS DATE) AS day
FROM calendar_days
WHERE regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(day) > 0
