-- uses: home_companies
SELECT name, gics_sector, trim(market, ' ') AS market, category_list, funding_total_usd, funding_rounds,
    founded_year, first_funding_at, last_funding_at, country_code, status, funding_year AS first_funding_year,
    event AS crisis_event, description AS crisis_description, year AS event_year
FROM home_companies JOIN economic_events ON year = funding_year
