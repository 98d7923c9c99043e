-- Runs of quarters without a report between two reports of one school.
WITH reported AS (
    SELECT DISTINCT school, date_trunc('quarter', term_start_date)::DATE AS start
    FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
), steps AS (
    SELECT *, lead(start) OVER (PARTITION BY school ORDER BY start) AS next_start FROM reported
)
SELECT school, (start + INTERVAL 3 MONTH)::DATE AS first_missing, (next_start - INTERVAL 3 MONTH)::DATE AS last_missing,
    date_diff('month', start, next_start) // 3 - 1 AS missing_terms
FROM steps
WHERE missing_terms > 0
