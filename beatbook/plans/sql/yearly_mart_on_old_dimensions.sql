-- The yearly mart of all loads when the dimensions know only the raw rows.
WITH incidents AS {staged}, events AS {staged_loads}
FROM {yearly_mart_of_events}
