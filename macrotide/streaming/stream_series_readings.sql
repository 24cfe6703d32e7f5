-- uses: series_api_landing
SELECT area_code, indicator, try_cast(obs_date AS DATE) AS observation_date,
    CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(obs_value AS DOUBLE)) THEN try_cast(obs_value AS DOUBLE) END AS value,
    response_id, fetched_at
FROM series_api_landing
WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(observation_date) > 0
QUALIFY row_number() OVER (
    PARTITION BY area_code, indicator, obs_date ORDER BY fetched_at DESC, response_id DESC, obs_index DESC) = 1
