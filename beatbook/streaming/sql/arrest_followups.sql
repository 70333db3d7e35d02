-- Rows loaded without an arrest, paired with later corrections that record one.
SELECT DISTINCT id, opened.loaded_at AS open_loaded_at, closed.loaded_at AS arrest_loaded_at,
    closed.loaded_at::DATE - opened.loaded_at::DATE AS days_between
FROM {staged} AS opened JOIN {staged_corrections} AS closed USING (id)
WHERE NOT opened.was_arrested AND closed.was_arrested AND closed.updated_on > opened.updated_on
    AND closed.loaded_at BETWEEN opened.loaded_at AND opened.loaded_at + INTERVAL 180 DAYS
