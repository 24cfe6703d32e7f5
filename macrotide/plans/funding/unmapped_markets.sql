WITH missed AS (
    SELECT trim(market, ' ') AS market, count(*) AS company_count,
        sum(greatest(funding_total_usd, 0))::BIGINT AS total_funding_usd
    FROM companies c ANTI JOIN market_gics m ON rtrim(m.market, ' ') = trim(c.market, ' ')
    WHERE trim(market, ' ') <> '' GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY total_funding_usd DESC) AS funding_rank, (
    SELECT min(m.market) FROM market_gics m
    WHERE lower(regexp_replace(m.market, '[ \t]', '', 'g')) = lower(regexp_replace(missed.market, '[ \t]', '', 'g'))
) AS near_match
FROM missed
