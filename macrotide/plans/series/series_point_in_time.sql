-- uses: typed_observations, month_spine_load
WITH known AS (
    SELECT area_code, indicator, month_date AS known_on, observation_date, value, fetched_at
    FROM typed_observations JOIN month_spine_load ON fetched_at < month_date AND observation_date <= month_date
    QUALIFY row_number() OVER (
        PARTITION BY area_code, indicator, month_date, observation_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT * FROM known WHERE value IS NOT NULL
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY area_code, indicator, known_on)
