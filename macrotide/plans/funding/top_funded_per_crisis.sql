-- uses: funded_companies, named_crises
WITH entrants AS (
    SELECT crisis_event, gics_sector, permalink, max(funding_total_usd) AS usd
    FROM funded_companies JOIN named_crises USING (funding_year) WHERE permalink IS NOT NULL GROUP BY ALL
)
SELECT crisis_event, gics_sector,
    (row_number() OVER (PARTITION BY crisis_event, gics_sector ORDER BY usd DESC, permalink))::INT AS funding_rank,
    permalink, usd AS funding_total_usd, usd / sum(usd) OVER (PARTITION BY crisis_event, gics_sector) AS funding_share
FROM entrants QUALIFY funding_rank <= 10
