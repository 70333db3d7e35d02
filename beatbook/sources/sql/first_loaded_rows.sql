-- The raw table when each path loads once.
WITH chosen AS (FROM {load_log} WHERE status = 'LOADED')
FROM {rows_of_deliveries}
