-- The location dimension.
WITH incidents AS {staged}
FROM {locations_of_incidents}
