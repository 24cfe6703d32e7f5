-- uses: funded_companies, named_crises
WITH entrants AS (
    SELECT *, trim(market, ' ') AS trade, if(funded_on = min(funded_on) OVER rivals, 'first', 'follower') AS cohort
    FROM funded_companies JOIN named_crises USING (funding_year) WHERE trade <> ''
    WINDOW rivals AS (PARTITION BY crisis_event, trim(market, ' '))
    QUALIFY min(funded_on) OVER rivals < max(funded_on) OVER rivals
)
SELECT crisis_event, cohort, count(DISTINCT trade) AS markets, count(*) AS company_count,
    avg(funding_total_usd) AS avg_funding_usd, count(*) FILTER (status = 'acquired') AS acquired,
    count(*) FILTER (status = 'closed') AS closed
FROM entrants GROUP BY ALL
