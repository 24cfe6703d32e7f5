-- uses: funded_companies, company_entity_resolution
WITH entities AS (
    SELECT min(funding_year) AS funding_year, count(*) AS listings, sum(funding_total_usd) AS listed,
        max(funding_total_usd) AS once
    FROM (SELECT *, row_number() OVER () AS row_no FROM funded_companies)
    LEFT JOIN company_entity_resolution USING (permalink)
    GROUP BY entity, if(entity IS NULL, row_no, 0)
)
SELECT funding_year, sum(listings)::BIGINT AS listings, count(*) AS companies,
    sum(listed)::BIGINT AS listed_funding_usd,
    sum(once)::BIGINT AS distinct_funding_usd, listed_funding_usd / distinct_funding_usd - 1 AS overstatement
FROM entities GROUP BY funding_year
