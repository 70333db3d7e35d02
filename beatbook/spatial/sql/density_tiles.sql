-- Incidents per year and cell at three sizes.
WITH counts AS (
    SELECT cell_size, floor(x_coordinate / cell_size)::BIGINT AS cell_x, floor(y_coordinate / cell_size)::BIGINT AS cell_y,
        year(incident_date) AS year, crime_category, count(*) AS n, count(*) FILTER (violent) AS violent
    FROM {staged} LEFT JOIN {offense_classes} ON upper(crime_category) = listed,
        unnest([660, 2640, 10560]::BIGINT[]) AS sizes (cell_size)
    WHERE COLUMNS('incident_date|_coordinate') IS NOT NULL AND (x_coordinate != 0 OR y_coordinate != 0)
    GROUP BY ALL
)
SELECT cell_size, cell_x, cell_y, year, sum(n)::BIGINT AS incidents, sum(violent)::BIGINT AS violent_incidents,
    any_value(crime_category ORDER BY n DESC, crime_category) AS top_category
FROM counts
GROUP BY ALL
