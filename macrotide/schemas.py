"""Source table schemas as Spark DDL strings."""

SERIES_OBSERVATIONS = """
    fetch_id bigint, area_code string, indicator string, obs_date string, obs_value string,
    fetched_at timestamp_ntz"""

API_RESPONSES = """
    response_id bigint, area_code string, indicator string, fetched_at timestamp_ntz, http_status int,
    body string"""

STATIC_SERIES_FILES = (
    "file_path string, area_code string, indicator string, csv_text string"
)

# Company columns in an export file; the warehouse adds the sector.
COMPANY_RECORD = """
    permalink string, name string, homepage_url string, category_list string, market string,
    funding_total_usd bigint, status string, country_code string, state_code string, region string,
    city string, funding_rounds int, founded_at string, founded_month string, founded_quarter string,
    founded_year int, first_funding_at string, last_funding_at string"""

COMPANIES = f"{COMPANY_RECORD}, gics_sector string"

COMPANY_EXPORT_LINES = (
    "export_id bigint, line_no int, exported_at timestamp_ntz, line_text string"
)

LOAD_LOG = """
    log_id bigint, procedure_name string, table_name string, status string, error_message string,
    rows_loaded bigint, executed_at timestamp_ntz"""

MARKET_GICS = "market string, gics_sector string"

ECONOMIC_EVENTS = "year int, event string, description string"

SECTOR_PERFORMANCE = (
    "year int, event string, sector string, return_pct string, performance_rank string"
)

DATA_SOURCES = "source_table string, source string, description string"

CALENDAR_DAYS = "observation_date string"

CURATED_FILES = (
    "file_id bigint, table_name string, delivered_at timestamp_ntz, csv_text string"
)

SECTOR_RETURNS = """
    return_id bigint, area_code string, year int, sector string, return_pct string, published_at timestamp_ntz"""

SECTOR_ALIASES = "sector string, gics_sector string"

SOURCE_SCHEMAS = {
    "series_observations": SERIES_OBSERVATIONS,
    "api_responses": API_RESPONSES,
    "static_series_files": STATIC_SERIES_FILES,
    "companies": COMPANIES,
    "company_export_lines": COMPANY_EXPORT_LINES,
    "load_log": LOAD_LOG,
    "market_gics": MARKET_GICS,
    "economic_events": ECONOMIC_EVENTS,
    "sector_performance": SECTOR_PERFORMANCE,
    "data_sources": DATA_SOURCES,
    "calendar_days": CALENDAR_DAYS,
    "curated_files": CURATED_FILES,
    "sector_returns": SECTOR_RETURNS,
    "sector_aliases": SECTOR_ALIASES,
}
