-- uses: funded_companies
WITH cohorts AS (
    SELECT gics_sector, funding_year, count(*) AS company_count, sum(funding_total_usd)::BIGINT AS total_funding_usd,
        list(funding_total_usd::DOUBLE ORDER BY funding_total_usd DESC) AS amounts
    FROM funded_companies GROUP BY ALL
)
SELECT * EXCLUDE (amounts),
    list_sum([list_sum([abs(one - other) FOR other IN amounts]) FOR one IN amounts]) / 2 / company_count
        / total_funding_usd AS gini,
    list_sum(amounts[:ceil(company_count / 10)::INT]) / total_funding_usd AS top_decile_share
FROM cohorts
