-- uses: home_companies, event_years
WITH marked AS (
    SELECT *, funding_year IN (FROM event_years) AS in_crisis FROM home_companies
), tagged AS (
    SELECT *, unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(category_list, '|')])) AS category
    FROM marked
)
SELECT category, count(*) AS company_count, count(*) FILTER (in_crisis) AS crisis_count,
    sum(greatest(funding_total_usd, 0))::BIGINT AS total_funding_usd,
    crisis_count / company_count / nullif((SELECT avg(in_crisis::INT) FROM marked), 0) AS tilt
FROM tagged WHERE category <> '' GROUP BY category
