SELECT DISTINCT year AS funding_year, event AS crisis_event FROM economic_events WHERE event IS NOT NULL
