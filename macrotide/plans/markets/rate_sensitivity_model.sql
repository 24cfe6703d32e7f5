-- uses: monthly_changes
WITH points AS (
    SELECT area_code, gain.indicator AS asset, gain.change AS y, rate.change AS r, dollar.change AS d
    FROM monthly_changes gain
    JOIN monthly_changes rate USING (area_code, month)
    JOIN monthly_changes dollar USING (area_code, month)
    WHERE gain.indicator IN ('sp500', 'nasdaq', 'gold') AND rate.indicator = 'interest_rate_10yr'
        AND dollar.indicator = 'dollar_index'
), fits AS (
    SELECT area_code, asset, count(*) AS months, corr(r, d) AS rd, corr(r, y) AS ry, corr(d, y) AS dy,
        (ry - dy * rd) / (1 - rd * rd) * stddev(y) / stddev(r) AS rate_beta,
        (dy - ry * rd) / (1 - rd * rd) * stddev(y) / stddev(d) AS dollar_beta,
        avg(y) - rate_beta * avg(r) - dollar_beta * avg(d) AS intercept
    FROM points GROUP BY area_code, asset
    HAVING months >= 24 AND least(count(DISTINCT y), count(DISTINCT r), count(DISTINCT d)) > 1 AND rd * rd < 0.999
)
SELECT area_code, asset, months, intercept, rate_beta, dollar_beta,
    (ry * ry + dy * dy - 2 * ry * dy * rd) / (1 - rd * rd) AS r_squared
FROM fits
