-- Mean enrolment by school and by term label and total enrolment by date, numbered in label order.
WITH points AS (
    SELECT 'by_school' AS series, school AS label, avg(enrollment_this_term) AS value
    FROM terms_enrollment GROUP BY school
    UNION ALL
    SELECT 'by_term', term_label, avg(enrollment_this_term) FROM terms_enrollment GROUP BY term_label
    UNION ALL
    SELECT 'by_date', term_start_date::VARCHAR, coalesce(sum(enrollment_this_term), 0)::DOUBLE
    FROM terms_enrollment GROUP BY term_start_date
)
SELECT series, label, row_number() OVER (PARTITION BY series ORDER BY label) AS position, value
FROM points
WHERE label IS NOT NULL
