-- uses: typed_observations, readings
WITH landed AS (
    SELECT area_code, indicator, count(*) AS raw_rows,
        count(*) - count(DISTINCT (fetch_id, obs_date, obs_value, fetched_at)) AS repeated_rows,
        count(DISTINCT fetch_id) AS fetches, count(*) - count(observation_date) AS bad_date_rows,
        count(DISTINCT observation_date) AS dates
    FROM typed_observations GROUP BY ALL
), spaced AS (
    SELECT *, observation_date - lag(observation_date) OVER (
        PARTITION BY area_code, indicator ORDER BY observation_date) AS gap
    FROM readings
), usual AS (
    SELECT area_code, indicator, gap::INT AS usual_gap_days FROM spaced WHERE gap IS NOT NULL
    GROUP BY area_code, indicator, gap
    QUALIFY row_number() OVER (PARTITION BY area_code, indicator ORDER BY count(*) DESC, gap) = 1
), spans AS (
    SELECT area_code, indicator, count(*) AS found,
        min(observation_date) AS first_date, max(observation_date) AS last_date
    FROM readings GROUP BY ALL
)
SELECT area_code, indicator, raw_rows, repeated_rows, fetches, bad_date_rows, coalesce(found, 0) AS readings,
    dates - coalesce(found, 0) AS missing_values, first_date, last_date, usual_gap_days
FROM landed LEFT JOIN spans USING (area_code, indicator) LEFT JOIN usual USING (area_code, indicator)
