-- uses: indicator_panel
SELECT * EXCLUDE (debt_to_gdp, dollar_index, federal_interest_payments) FROM indicator_panel
