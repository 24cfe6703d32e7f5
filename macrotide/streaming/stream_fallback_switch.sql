-- uses: series_api_landing
WITH judged AS (
    SELECT *, response_id IN (SELECT response_id FROM series_api_landing) AS good,
        row_number() OVER (PARTITION BY area_code, indicator ORDER BY fetched_at, response_id) AS response_no
    FROM (SELECT DISTINCT * FROM api_responses)
), counted AS (
    SELECT area_code, indicator, count(*) AS responses, count(*) FILTER (NOT good) AS bad_responses,
        max(fetched_at) FILTER (good) AS last_good_at, count(*) - max(if(good, response_no, 0)) AS bad_streak
    FROM judged GROUP BY ALL
)
SELECT counted.*, CASE WHEN bad_streak = 0 THEN 'live' WHEN file_path IS NULL THEN 'none' ELSE 'static' END AS source
FROM counted LEFT JOIN static_series_files USING (area_code, indicator)
