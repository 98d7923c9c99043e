-- Enrolment, participation and like-for-like growth per school and academic year.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), known AS (
    SELECT * FROM current_terms WHERE enrollment_this_term IS NOT NULL
)
SELECT t.school, year(t.term_start_date - INTERVAL 6 MONTH) AS academic_year,
    count(*) AS n_terms,
    sum(t.enrollment_this_term)::BIGINT AS enrollment,
    sum(t.enrollment_this_term) FILTER (t.total_students_in_school > 0)
        / sum(t.total_students_in_school) FILTER (t.total_students_in_school > 0) AS participation,
    count(e.id) AS matched_terms,
    CASE WHEN sum(e.enrollment_this_term) > 0
        THEN sum(t.enrollment_this_term) FILTER (e.id IS NOT NULL) / sum(e.enrollment_this_term) - 1 END AS growth
FROM known t LEFT JOIN known e
    ON e.school = t.school AND year(e.term_start_date) = year(t.term_start_date) - 1
    AND month(e.term_start_date) = month(t.term_start_date) AND day(e.term_start_date) = day(t.term_start_date)
GROUP BY t.school, academic_year
