-- uses: year_end_values
WITH changes AS (
    SELECT now.area_code, now.year, now.indicator,
        CASE WHEN now.indicator = 'interest_rate_10yr' THEN now.value - ago.value
            WHEN now.value > 0 AND ago.value > 0 THEN ln(now.value / ago.value) END AS change
    FROM year_end_values now
    JOIN year_end_values ago ON ago.area_code = now.area_code AND ago.indicator = now.indicator
        AND ago.year = now.year - 1
)
SELECT * FROM changes
PIVOT (max(change) FOR indicator IN ('cpi', 'sp500', 'gold', 'dollar_index', 'interest_rate_10yr'))
WHERE COLUMNS(*) IS NOT NULL
