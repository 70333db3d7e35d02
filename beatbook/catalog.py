"""Names of all warehouse tables, grouped by layer."""

from beatbook.storage.warehouse import TableName

# Raw source records, stored as strings.
RAW_INCIDENTS = TableName("RAW", "incident_raw")
RAW_CORRECTIONS = TableName("RAW", "incident_corrections")
RAW_HARBOR = TableName("RAW", "harbor_raw")
RAW_SHIRE = TableName("RAW", "shire_raw")

# Typed staging tables.
STAGED_INCIDENTS = TableName("STAGE", "stg_incidents")
INGESTED_INCIDENTS = TableName("STAGE", "stg_ingested_incidents")
HARBOR_COMPLAINTS = TableName("STAGE", "stg_harbor_complaints")
SHIRE_REPORTS = TableName("STAGE", "stg_shire_reports")
ALL_SOURCES = TableName("STAGE", "stg_all_sources")
CLEAN_INCIDENTS = TableName("STAGE", "stg_clean_incidents")
DEDUPLICATED_VERSIONS = TableName("STAGE", "stg_distinct_versions")
ON_TIME_ROWS = TableName("STAGE", "stg_on_time_rows")
OUT_OF_WINDOW_ROWS = TableName("STAGE", "stg_off_window_rows")

# Dimensions and tables with one row per incident.
DIM_CRIME_TYPE = TableName("CORE", "dim_crime_type")
DIM_LOCATION = TableName("CORE", "dim_location")
DIM_DATE = TableName("CORE", "dim_date")
CURRENT_INCIDENTS = TableName("CORE", "current_incidents")
INCIDENT_KEYS = TableName("CORE", "incident_keys")
WITHDRAWALS = TableName("CORE", "withdrawals")
COMMUNITY_AREAS = TableName("CORE", "community_areas")

# SCD Type 2 history tables.
CRIME_TYPE_SNAPSHOT = TableName("CORE_HISTORY", "crime_type_snapshot")
INCIDENT_HISTORY = TableName("CORE_HISTORY", "incident_history")

# Analyst-facing data marts.
FACT_EVENTS = TableName("MART", "fct_crime_events")
DAILY_MART = TableName("MART", "mart_crime_daily_by_area")
YEARLY_MART = TableName("MART", "mart_crime_area_snapshot")
CURRENT_DAILY_MART = TableName("MART", "mart_current_daily_by_area")
LIVE_DAILY_MART = TableName("MART", "mart_live_daily_by_area")
MONTHLY_COUNTS = TableName("MART", "mart_monthly_counts")
BURST_ALERTS = TableName("MART", "beat_burst_alerts")
ARREST_FOLLOWUPS = TableName("MART", "arrest_followups")
MAP_TILES = TableName("MART", "map_tiles")
MONTHLY_SKETCHES = TableName("MART", "monthly_case_sketches")
ARREST_SCORECARD = TableName("MART", "arrest_scorecard")

# Audit logs and data quality results.
RUN_AUDIT = TableName("META", "run_audit")
LOAD_LOG = TableName("META", "load_log")
MALFORMED_FILES = TableName("META", "malformed_files")
FEED_REJECTS = TableName("META", "feed_rejects")
MERGE_LOG = TableName("META", "last_merge")
TEST_REPORT = TableName("META", "data_test_report")
TEST_FAILURES = TableName("META", "data_test_offenders")
CAST_FAILURES = TableName("META", "cast_failures")
QUARANTINE = TableName("META", "quarantined_incidents")

# State that incremental jobs persist between runs.
LOAD_IN_PROGRESS = TableName("STATE", "load_in_progress")
LOCATION_TOTALS = TableName("STATE", "location_totals")
LATEST_VERSIONS = TableName("STATE", "winning_versions")
VIOLENT_OBSERVATIONS = TableName("STATE", "violent_sightings")
ARREST_OBSERVATIONS = TableName("STATE", "arrest_sightings")
