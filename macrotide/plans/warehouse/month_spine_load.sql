-- uses: valid_days
SELECT DISTINCT date_trunc('month', day)::DATE AS month_date FROM valid_days
