-- uses: readings
WITH nearby AS (
    SELECT *, list(value) OVER (
        PARTITION BY area_code, indicator ORDER BY observation_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near
    FROM readings QUALIFY len(near) = 11
), centred AS (
    SELECT *, list_sort(near)[6] AS local_median FROM nearby
)
SELECT * EXCLUDE (near), list_sort([abs(other - local_median) FOR other IN near])[6] AS local_mad
FROM centred WHERE local_mad > 0 AND abs(value - local_median) > 10 * local_mad
