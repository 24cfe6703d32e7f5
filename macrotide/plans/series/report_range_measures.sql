-- uses: measure_per_date_sum
WITH cells AS (
    SELECT 'period' AS cell, greatest(make_date(year, 1, 1), DATE '1973-02-15') AS date_from,
        least(make_date(year, 12, 31), DATE '2025-06-15') AS date_to
    FROM range(1973, 2026) years(year)
    UNION ALL SELECT 'total', DATE '1973-02-15', DATE '2025-06-15'
), near AS (
    SELECT *, observation_date >= date_from AS is_current, observation_date <= date_to - INTERVAL 1 YEAR AS is_prior
    FROM measure_per_date_sum JOIN cells ON observation_date BETWEEN date_from - INTERVAL 1 YEAR AND date_to
)
SELECT area_code, measure, cell, date_from, date_to, max(observation_date) FILTER (is_current) AS last_date,
    arg_max(value, observation_date) FILTER (is_current) AS current_value,
    arg_max(value, observation_date) FILTER (is_prior) AS prior_value,
    (coalesce(current_value, 0) - prior_value) / nullif(prior_value, 0) AS yoy
FROM near WHERE is_current OR is_prior
GROUP BY area_code, measure, cell, date_from, date_to
