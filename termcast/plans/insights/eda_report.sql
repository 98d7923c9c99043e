-- The points of the three charts of means, and the pairwise correlation of all numeric columns.
WITH cells AS (
    SELECT row_id, name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT id AS row_id, COLUMNS(* EXCLUDE (term_start_date, term_label, school))::DOUBLE FROM terms_enrollment)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT 'by_school' AS chart, school AS key_a, '' AS key_b,
    count(enrollment_this_term) AS n, avg(enrollment_this_term) AS value
FROM terms_enrollment WHERE school IS NOT NULL GROUP BY school
UNION ALL
SELECT 'by_term', term_label, '', count(enrollment_this_term), avg(enrollment_this_term)
FROM terms_enrollment WHERE term_label IS NOT NULL GROUP BY term_label
UNION ALL
SELECT 'trend', school, term_start_date::VARCHAR, count(enrollment_this_term), avg(enrollment_this_term)
FROM terms_enrollment WHERE school IS NOT NULL AND term_start_date IS NOT NULL GROUP BY school, term_start_date
UNION ALL
SELECT 'correlation', a.name, b.name, count(a.x + b.x), CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END
FROM cells a JOIN cells b USING (row_id)
GROUP BY a.name, b.name
