-- Rows and incidents of each table of a full build.
SELECT 'STAGE' AS layer, 'stg_incidents' AS table_name, count(*) AS row_count, count(*) AS incidents FROM {staged}
UNION ALL SELECT 'CORE', 'dim_crime_type', count(*), ifnull(sum(total_incidents), 0)::BIGINT FROM {crime_types}
UNION ALL SELECT 'CORE', 'dim_location', count(*), ifnull(sum(total_incidents), 0)::BIGINT FROM {locations}
UNION ALL SELECT 'CORE', 'dim_date', count(*), NULL FROM {calendar}
UNION ALL SELECT 'MART', 'fct_crime_events', count(*), ifnull(sum(incident_count), 0)::BIGINT FROM {fact_events}
UNION ALL
SELECT 'MART', 'mart_crime_daily_by_area', count(*), ifnull(sum(total_incidents), 0)::BIGINT FROM {daily_mart}
UNION ALL
SELECT 'MART', 'mart_crime_area_snapshot', count(*), ifnull(sum(total_incidents), 0)::BIGINT FROM {yearly_mart}
