-- uses: newest_records
SELECT gics_sector, year AS funding_year, count(*) AS company_count,
    sum(funding_total_usd)::BIGINT AS total_funding_usd,
    count(*) FILTER (status = 'operating') AS still_operating, count(*) FILTER (status = 'acquired') AS acquired,
    count(*) FILTER (status = 'closed') AS closed
FROM newest_records JOIN economic_events ON year = year(try_cast(first_funding_at AS DATE))
WHERE country_code = 'USA' AND funding_total_usd > 0 AND year > 0
    AND regexp_full_match(first_funding_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
GROUP BY ALL
