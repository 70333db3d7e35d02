-- The crime type dimension.
WITH incidents AS {staged}
FROM {crime_types_of_incidents}
