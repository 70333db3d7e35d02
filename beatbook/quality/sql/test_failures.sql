-- The failures of each declared test.
WITH stg AS {staged}, types AS {crime_types}, places AS {locations}, days AS {calendar},
    fact AS {fact_events}, daily AS {daily_mart}, yearly AS {yearly_mart},
null_counts AS (
    SELECT 'stg_incidents' AS table_name, count(*) - count(COLUMNS('^(id|incident_timestamp|crime_category)$'))
    FROM stg
    UNION ALL BY NAME
    SELECT 'dim_crime_type' AS table_name, count(*) - count(COLUMNS('_key|category|severity')) FROM types
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, count(*) - count(COLUMNS('_key|district|area|ward')) FROM places
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) - count(COLUMNS('^date|is_weekend')) FROM days
    UNION ALL BY NAME
    SELECT 'fct_crime_events' AS table_name, count(*) - count(COLUMNS('event_key|^id$|date_key')) FROM fact
    UNION ALL BY NAME
    SELECT 'mart_crime_daily_by_area' AS table_name, count(*) - count(COLUMNS('date_key|total_')) FROM daily
    UNION ALL BY NAME
    SELECT 'mart_crime_area_snapshot' AS table_name, count(*) - count(COLUMNS('year|district')) FROM yearly
), keys AS (
    SELECT 'dim_crime_type' AS table_name, 'crime_type_key' AS column_name, crime_type_key AS key FROM types
    UNION ALL SELECT 'dim_location', 'location_key', location_key FROM places
    UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM days
    UNION ALL SELECT 'fct_crime_events', 'crime_event_key', crime_event_key::VARCHAR FROM fact
    UNION ALL VALUES ('dim_crime_type', 'crime_type_key', NULL), ('dim_location', 'location_key', NULL),
        ('fct_crime_events', 'crime_event_key', NULL)
), results AS (
    SELECT table_name, column_name, 'not_null' AS test_name, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT table_name, column_name, 'unique', count(key) FILTER (uses > 1)
    FROM (SELECT *, count(*) AS uses FROM keys GROUP BY ALL) GROUP BY ALL
    UNION ALL
    SELECT 'dim_crime_type', 'severity_level', 'accepted_values', count(DISTINCT severity_level)
    FROM types WHERE severity_level NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
    UNION ALL
    SELECT 'fct_crime_events', 'date_key', 'relationships', count(date_key) FROM fact ANTI JOIN days USING (date_key)
    UNION ALL
    SELECT 'fct_crime_events', 'location_key', 'relationships', count(location_key)
    FROM fact ANTI JOIN places USING (location_key)
    UNION ALL
    SELECT 'fct_crime_events', 'crime_type_key', 'relationships', count(crime_type_key)
    FROM fact ANTI JOIN types USING (crime_type_key)
    UNION ALL
    SELECT 'mart_crime_daily_by_area', 'date_key', 'relationships', count(date_key)
    FROM daily ANTI JOIN days USING (date_key)
    UNION ALL
    SELECT 'mart_crime_daily_by_area', 'crime_type_key', 'relationships', count(crime_type_key)
    FROM daily ANTI JOIN types USING (crime_type_key)
)
SELECT *, failures = 0 AS passed FROM results
