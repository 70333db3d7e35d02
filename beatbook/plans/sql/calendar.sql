-- The date dimension.
WITH span AS (
    SELECT generate_series(min(incident_date), max(incident_date), INTERVAL 1 DAY) AS days FROM {staged}
), days AS (
    SELECT unnest(ifnull(days, [NULL]))::DATE AS d FROM span
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS date, year(d) AS year, month(d) AS month,
    day(d) AS day_of_month, monthname(d) AS month_name, monthname(d)[:3] AS month_name_short,
    quarter(d) AS quarter, strftime(d, '%Y-Q') || quarter(d) AS year_quarter, year(d) AS iso_year,
    week(d) AS iso_week, dayofweek(d) + 1 AS day_of_week_us, dayname(d)[:3] AS day_name_short,
    dayname(d) AS day_name, (isodow(d) > 5) IS TRUE AS is_weekend, (day(d) = 1) IS TRUE AS is_month_start,
    (day(d + 1) = 1) IS TRUE AS is_month_end
FROM days
