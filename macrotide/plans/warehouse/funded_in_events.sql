-- uses: dated_companies
SELECT * EXCLUDE (funded_on, funding_year, year) FROM dated_companies LEFT JOIN economic_events ON year = funding_year
