-- uses: company_sector_update
SELECT * EXCLUDE (matched),
    CASE WHEN regexp_full_match(first_funding_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND first_funding_at > '0001'
        THEN try_cast(first_funding_at AS DATE) END AS funded_on,
    year(funded_on)::INT AS funding_year
FROM company_sector_update
