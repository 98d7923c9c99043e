-- Missing and distinct values of every column, and the range and spread of the numeric ones.
WITH cells AS (
    SELECT column_name, cell,
        CASE WHEN column_name NOT IN ('term_start_date', 'term_label', 'school') THEN cell::DOUBLE END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM terms_enrollment)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), known AS (
    SELECT column_name,
        CASE WHEN number = 0 THEN '0' WHEN coalesce(isfinite(number), true) THEN cell END AS cell,
        CASE WHEN isfinite(number) THEN number END AS number
    FROM cells
)
SELECT column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing, count(DISTINCT cell) AS n_distinct,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value, stddev_samp(number) AS stddev_value
FROM known
GROUP BY column_name
