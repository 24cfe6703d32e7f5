-- uses: period_end_levels, calendar_periods
WITH cells AS (
    SELECT area_code, grain, period, measure, now.value AS "Current Value", prior.value AS "Prior Year",
        (coalesce(now.value, 0) - prior.value) / nullif(prior.value, 0) AS "YoY %"
    FROM (SELECT * FROM calendar_periods, (SELECT DISTINCT area_code, measure FROM period_end_levels))
    LEFT JOIN period_end_levels now USING (area_code, measure, grain, period)
    LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 1 YEAR)::DATE AS period) FROM period_end_levels) prior
        USING (area_code, measure, grain, period)
)
SELECT * FROM cells UNPIVOT (value FOR time_calculation IN ("Current Value", "Prior Year", "YoY %"))
