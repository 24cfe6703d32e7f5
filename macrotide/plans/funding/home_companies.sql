-- uses: dated_companies
SELECT * FROM dated_companies WHERE country_code = 'USA' AND funded_on IS NOT NULL
