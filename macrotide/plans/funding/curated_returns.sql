SELECT year, sector, try_cast(return_pct AS DOUBLE) AS gain
FROM sector_performance
WHERE year IS NOT NULL AND sector IS NOT NULL AND isfinite(gain)
    AND regexp_full_match(trim(return_pct, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
