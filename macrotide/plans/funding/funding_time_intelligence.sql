-- uses: funded_companies, date_table, grains, calendar_periods
WITH measured AS (
    SELECT * FROM (
        SELECT gics_sector, grain, date_trunc(grain, funded_on)::DATE AS period, count(*)::DOUBLE AS company_count,
            sum(funding_total_usd)::DOUBLE AS total_funding_usd
        FROM funded_companies JOIN date_table ON calendar_date = funded_on, grains GROUP BY ALL
    ) UNPIVOT (amount FOR measure IN (company_count, total_funding_usd))
), cells AS (
    SELECT gics_sector, p.grain, p.period, measure,
        max(amount) FILTER (m.period = p.period) AS "Current Value",
        max(amount) FILTER (m.period < p.period) AS "Prior Year",
        (coalesce("Current Value", 0) - "Prior Year") / "Prior Year" AS "YoY %"
    FROM calendar_periods p JOIN measured m ON m.grain = p.grain AND m.period IN (p.period, p.period - INTERVAL 1 YEAR)
    GROUP BY gics_sector, p.grain, p.period, measure
)
SELECT * FROM cells UNPIVOT (value FOR time_calculation IN ("Current Value", "Prior Year", "YoY %"))
