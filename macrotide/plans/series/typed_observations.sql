SELECT *,
    CASE WHEN strftime(try_cast(obs_date AS DATE), '%Y-%m-%d') = obs_date AND obs_date BETWEEN '0001' AND '9999-13'
        AND length(obs_date) = 10 THEN try_cast(obs_date AS DATE) END AS observation_date,
    CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(obs_value AS DOUBLE)) THEN try_cast(obs_value AS DOUBLE) END AS value
FROM series_observations
