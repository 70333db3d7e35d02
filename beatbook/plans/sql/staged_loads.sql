-- The raw rows and the corrections, staged together.
FROM {staged} UNION ALL FROM {staged_corrections}
