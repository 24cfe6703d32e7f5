-- uses: year_end_values
WITH years AS (
    SELECT area_code, year, max(value) FILTER (indicator = 'federal_interest_payments') AS paid,
        max(value) FILTER (indicator = 'debt_to_gdp') AS debt, max(value) FILTER (indicator = 'cpi') AS cpi,
        max(value) FILTER (indicator = 'interest_rate_10yr') AS rate
    FROM year_end_values GROUP BY ALL HAVING paid IS NOT NULL
)
SELECT now.area_code, now.year, now.paid AS interest_payments, now.debt AS debt_to_gdp,
    now.rate AS interest_rate_10yr, CASE WHEN now.paid > 0 AND ago.paid > 0 THEN now.paid / ago.paid - 1 END AS growth,
    CASE WHEN growth IS NOT NULL AND now.cpi > 0 AND ago.cpi > 0
        THEN (now.paid / now.cpi) / (ago.paid / ago.cpi) - 1 END AS real_growth,
    NOT EXISTS (FROM years past WHERE past.area_code = now.area_code AND past.year < now.year AND past.paid >= now.paid)
        AS is_record
FROM years now LEFT JOIN years ago ON ago.area_code = now.area_code AND ago.year = now.year - 1
