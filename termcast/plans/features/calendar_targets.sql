-- The enrolment exactly one to four quarters after every term that starts on a quarter's first day.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), wanted AS (
    SELECT id, school, term_start_date, unnest([1, 2, 3, 4]) AS horizon
    FROM current_terms
    WHERE day(term_start_date) = 1 AND month(term_start_date) IN (1, 4, 7, 10)
)
SELECT w.*, later.term_start_date AS target_date, later.enrollment_this_term AS target
FROM wanted w JOIN current_terms later
    ON later.school = w.school AND later.term_start_date = w.term_start_date + to_months(3 * horizon)
WHERE later.enrollment_this_term IS NOT NULL
