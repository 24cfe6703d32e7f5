-- uses: usable_responses
WITH opened AS (
    SELECT * EXCLUDE (body), json_extract(body, '$.observations[*]') AS elements,
        body ->> '$.units' AS units, body ->> '$.realtime_start' AS realtime_start
    FROM usable_responses
)
SELECT response_id, obs_index::INT AS obs_index, area_code, indicator, fetched_at,
    element ->> '$.date' AS obs_date, element ->> '$.value' AS obs_value, units, realtime_start
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS obs_index FROM opened)
