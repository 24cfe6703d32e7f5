-- uses: dated_companies
WITH judged AS (
    SELECT coalesce(funding_total_usd, 0) AS usd, events,
        CASE WHEN country_code IS DISTINCT FROM 'USA' THEN 'not_usa' WHEN funded_on IS NULL THEN 'no_valid_date'
            WHEN events IS NULL THEN 'no_event' WHEN usd <= 0 THEN 'no_positive_funding'
                ELSE 'counted' END AS disposition
    FROM dated_companies
    LEFT JOIN (SELECT year, count(*) AS events FROM economic_events GROUP BY year) ON year = funding_year
)
SELECT disposition, count(*) AS company_rows, sum(usd)::BIGINT AS funding_usd,
    if(disposition = 'counted', sum(events), 0)::BIGINT AS summary_rows,
    if(disposition = 'counted', sum(events * usd), 0)::BIGINT AS summary_funding_usd
FROM judged GROUP BY disposition
