-- The Mann-Kendall test over all pairs of each beat's months.
WITH counts AS (
    SELECT beat, year(incident_date) * 12 + month(incident_date) AS m, count(*) AS n
    FROM {staged} WHERE beat IS NOT NULL AND incident_date IS NOT NULL GROUP BY ALL
), series AS (
    SELECT beat, m, ifnull(n, 0) AS n
    FROM (SELECT DISTINCT beat FROM counts) CROSS JOIN (SELECT DISTINCT year * 12 + month AS m FROM {calendar})
    LEFT JOIN counts USING (beat, m)
), pairs AS (
    SELECT a.beat, ifnull(sum(sign(b.n - a.n)), 0)::BIGINT AS s, median((b.n - a.n) / (b.m - a.m)) AS slope
    FROM series AS a LEFT JOIN series AS b ON a.beat = b.beat AND a.m < b.m
    GROUP BY ALL
), spreads AS (
    SELECT beat, sum(n * t)::BIGINT AS incidents,
        (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS spread
    FROM (SELECT beat, n, count(*) AS t FROM series GROUP BY ALL)
    GROUP BY ALL
)
SELECT beat, incidents, s, slope, if(s = 0, 0, (s - sign(s)) / sqrt(spread)) AS z,
    if(z > 1.96, 'RISING', if(z < -1.96, 'FALLING', 'NONE')) AS trend
FROM pairs JOIN spreads USING (beat)
