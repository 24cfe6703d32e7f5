-- uses: mart_economic_indicators
SELECT area_code, observation_date, measure, sum(level) AS value
FROM mart_economic_indicators UNPIVOT (level FOR measure IN (
    cpi, interest_rate_10yr, sp500, gold, nasdaq, debt_to_gdp, dollar_index, federal_interest_payments))
GROUP BY ALL
