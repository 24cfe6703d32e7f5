-- uses: dated_companies, event_years
WITH cohorts AS (
    SELECT year(founded_on)::INT AS cohort_year, gics_sector, count(*) AS company_count,
        list_sort(list((funded_on - founded_on)::INT)) AS waits
    FROM (SELECT *, try_cast(founded_at AS DATE) AS founded_on FROM dated_companies)
    WHERE regexp_full_match(founded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND founded_at > '0001'
        AND funded_on >= founded_on
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(company_count + 1) // 2] AS median_wait_days,
    waits[(9 * company_count + 9) // 10] AS p90_wait_days,
    len([wait FOR wait IN waits IF wait <= 365]) / company_count AS within_year_share,
    cohort_year IN (FROM event_years) AS is_event_year
FROM cohorts
