SELECT DISTINCT year FROM economic_events WHERE year IS NOT NULL
