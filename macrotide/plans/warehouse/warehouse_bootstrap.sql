-- uses: indicator_panel, clean_companies, funded_in_events
-- uses: mart_crisis_funding, mart_funding_summary, mart_economic_indicators
SELECT layer, object_name, if(layer LIKE 'stg%', 'table', 'view') AS kind, column_count, row_count
FROM (VALUES
    ('stg_series', 'series_observations', 6, (SELECT count(*) FROM series_observations)),
    ('stg_series', 'load_log', 7, 0),
    ('stg_external', 'companies', 19, (SELECT count(*) FROM companies)),
    ('stg_external', 'market_gics', 2, (SELECT count(*) FROM market_gics)),
    ('stg_external', 'economic_events', 3, (SELECT count(*) FROM economic_events)),
    ('stg_external', 'sector_performance', 5, (SELECT count(*) FROM sector_performance)),
    ('stg_external', 'data_sources', 3, (SELECT count(*) FROM data_sources)),
    ('stg_external', 'month_spine', 1, (SELECT count(*) FROM month_spine_load)),
    ('int', 'indicator_panel', 10, (SELECT count(*) FROM indicator_panel)),
    ('int', 'clean_companies', 19, (SELECT count(*) FROM clean_companies)),
    ('int', 'funded_in_events', 21, (SELECT count(*) FROM funded_in_events)),
    ('mart', 'mart_crisis_funding', 15, (SELECT count(*) FROM mart_crisis_funding)),
    ('mart', 'mart_sector_rotation', 5, (SELECT count(*) FROM sector_performance)),
    ('mart', 'mart_funding_summary', 14, (SELECT count(*) FROM mart_funding_summary)),
    ('mart', 'mart_economic_indicators', 14, (SELECT count(*) FROM mart_economic_indicators)),
    ('mart', 'mart_rate_cycles', 7, (SELECT count(*) FROM indicator_panel))
) AS objects(layer, object_name, column_count, row_count)
