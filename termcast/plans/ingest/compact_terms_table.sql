-- The last row of every key with the number of rows it replaces, and all rows without a key.
SELECT *, count(*) OVER (PARTITION BY school, term_start_date) - 1 AS rows_removed
FROM terms_enrollment
WHERE school IS NOT NULL AND term_start_date IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY school, term_start_date)
UNION ALL
SELECT *, 0 FROM terms_enrollment WHERE school IS NULL OR term_start_date IS NULL
