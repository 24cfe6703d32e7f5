-- uses: date_table, grains
SELECT DISTINCT grain, date_trunc(grain, calendar_date)::DATE AS period FROM date_table, grains
