-- The yearly mart.
WITH incidents AS {staged}, events AS (FROM incidents)
FROM {yearly_mart_of_events}
