-- uses: indicator_panel
WITH moves AS (
    SELECT now.area_code, now.observation_date, now.gold / ago.gold - 1 AS gold_yoy,
        now.dollar_index / ago.dollar_index - 1 AS dollar_yoy,
        now.gold > ago.gold AND now.dollar_index < ago.dollar_index AS diverging
    FROM indicator_panel now
    JOIN indicator_panel ago ON ago.area_code = now.area_code
        AND ago.observation_date = now.observation_date - INTERVAL 1 YEAR
    WHERE now.gold > 0 AND ago.gold > 0 AND now.dollar_index > 0 AND ago.dollar_index > 0
), islands AS (
    SELECT *, observation_date
        - to_months(row_number() OVER (PARTITION BY area_code, diverging ORDER BY observation_date)) AS island
    FROM moves
)
SELECT * EXCLUDE (island),
    if(diverging, row_number() OVER (PARTITION BY area_code, diverging, island ORDER BY observation_date), 0)::INT
        AS streak_months
FROM islands
