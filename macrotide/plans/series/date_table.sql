-- uses: valid_days
SELECT calendar_date, year(calendar_date)::INT AS year, quarter(calendar_date)::INT AS quarter,
    month(calendar_date)::INT AS month, date_trunc('month', calendar_date)::DATE AS month_start,
    date_trunc('quarter', calendar_date)::DATE AS quarter_start,
    (calendar_date - INTERVAL 1 YEAR)::DATE AS prior_year_date,
    calendar_date IN (SELECT day FROM valid_days) AS in_source
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date FROM valid_days)
