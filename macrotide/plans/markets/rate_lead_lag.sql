-- uses: monthly_changes
SELECT rate.area_code, gain.indicator AS asset, lag_months::INT AS lag_months, count(*) AS pairs,
    CASE WHEN count(DISTINCT rate.change) > 1 AND count(DISTINCT gain.change) > 1
        THEN corr(rate.change, gain.change) END AS correlation
FROM (SELECT *, unnest(range(13)) AS lag_months FROM monthly_changes WHERE indicator = 'interest_rate_10yr') rate
JOIN monthly_changes gain ON gain.area_code = rate.area_code AND gain.month = rate.month + to_months(lag_months)
WHERE gain.indicator IN ('sp500', 'nasdaq', 'gold')
GROUP BY ALL HAVING pairs >= 24
