-- Subtotals from ward up to city, per year and overall.
SELECT CASE grouping(police_district, community_area, ward)
        WHEN 0 THEN 'ward' WHEN 1 THEN 'area' WHEN 3 THEN 'district' ELSE 'city' END AS area_level,
    if(grouping(year) = 0, 'year', 'all') AS period, year, police_district, community_area, ward,
    sum(n)::BIGINT AS total_incidents, sum(violent_incidents)::BIGINT AS violent_incidents,
    sum(arrests)::BIGINT AS arrests, sum(arrests) / sum(n) AS arrest_rate,
    sum(if(severity_level = 'LOW', n, 0))::BIGINT AS low, sum(if(severity_level = 'MEDIUM', n, 0))::BIGINT AS medium,
    sum(if(severity_level = 'HIGH', n, 0))::BIGINT AS high,
    sum(if(severity_level = 'CRITICAL', n, 0))::BIGINT AS critical,
    sum(if(severity_level IS NULL, n, 0))::BIGINT AS unclassified
FROM (SELECT *, total_incidents AS n FROM {daily_mart})
GROUP BY ROLLUP (year), ROLLUP (police_district, community_area, ward)
HAVING count(*) > 0
