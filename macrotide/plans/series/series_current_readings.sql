-- uses: typed_observations
SELECT area_code, indicator, observation_date, value, fetch_id, fetched_at
FROM typed_observations
WHERE observation_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area_code, indicator, observation_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
