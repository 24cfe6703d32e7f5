-- uses: typed_observations
WITH compared AS (
    SELECT *, value <> lag(value) OVER figure AS changed, row_number() OVER figure AS version_no
    FROM (SELECT DISTINCT * FROM typed_observations WHERE observation_date IS NOT NULL AND value IS NOT NULL)
    WINDOW figure AS (PARTITION BY area_code, indicator, observation_date ORDER BY fetched_at, fetch_id)
)
SELECT area_code, indicator, observation_date, count(*) AS versions, count(*) FILTER (changed) AS changes,
    arg_min(value, version_no) AS initial_value, arg_max(value, version_no) AS final_value,
    final_value - initial_value AS revision, max(fetched_at) FILTER (changed) AS last_changed_at
FROM compared
GROUP BY area_code, indicator, observation_date HAVING changes > 0
