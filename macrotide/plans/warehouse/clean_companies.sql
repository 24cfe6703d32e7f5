-- uses: company_sector_update
SELECT * EXCLUDE (matched) REPLACE (trim(market, ' ') AS market) FROM company_sector_update
