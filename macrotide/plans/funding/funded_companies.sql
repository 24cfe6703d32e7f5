-- uses: home_companies
SELECT * FROM home_companies WHERE funding_total_usd > 0
