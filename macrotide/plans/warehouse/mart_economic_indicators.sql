-- uses: indicator_panel
SELECT area_code, observation_date, year(observation_date)::INT AS year, month(observation_date)::INT AS month,
    indicator_panel.* EXCLUDE (area_code, observation_date), event AS crisis_event, description AS crisis_description
FROM indicator_panel LEFT JOIN economic_events ON economic_events.year = year(observation_date)
