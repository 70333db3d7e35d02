-- The staged rows with obvious data issues.
SELECT id, case_number, incident_timestamp, incident_year, crime_category, updated_on, latitude, longitude, loaded_at,
    concat_ws(',',
        if(id IS NULL, 'missing_id', NULL),
        if(incident_timestamp IS NULL, 'missing_time', NULL),
        if(crime_category IS NULL, 'missing_category', NULL),
        if(incident_year != year(incident_date), 'year_mismatch', NULL),
        if(updated_on < incident_timestamp, 'updated_too_early', NULL),
        if((latitude IS NULL) != (longitude IS NULL), 'half_point', NULL),
        if(x_coordinate = 0 AND y_coordinate = 0, 'fallback_point', NULL)
    ) AS reasons
FROM {staged}
WHERE reasons != ''
