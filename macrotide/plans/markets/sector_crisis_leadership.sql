-- uses: sector_returns_load
WITH compared AS (
    SELECT *, return_pct - avg(return_pct) OVER area_year AS excess, count(*) OVER area_year AS sectors,
        row_number() OVER (area_year ORDER BY return_pct DESC, gics_sector) AS place
    FROM sector_returns_load WINDOW area_year AS (PARTITION BY area_code, year)
), means AS (
    SELECT event AS crisis_event, gics_sector, count(*) AS area_years, round(avg(return_pct), 8) AS mean_return_pct,
        round(avg(excess), 8) AS mean_excess_pct, avg((place <= 2)::INT) AS top_share,
        avg((place >= sectors - 1)::INT) AS bottom_share
    FROM compared LEFT JOIN (SELECT DISTINCT year, event FROM economic_events WHERE event NOTNULL) USING (year)
    WHERE sectors >= 4 GROUP BY ALL
)
SELECT *, coalesce(
    ['Top', 'Second Top'][row_number() OVER (crisis ORDER BY mean_excess_pct DESC, gics_sector)],
    ['Bottom', 'Second Bottom'][row_number() OVER (crisis ORDER BY mean_excess_pct, gics_sector DESC)]
) AS performance_rank
FROM means WINDOW crisis AS (PARTITION BY crisis_event)
