-- The pool of students yet to take a compulsory course, carried from row to row.
WITH RECURSIVE current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), flows AS MATERIALIZED (
    SELECT school, term_start_date, row_number() OVER (PARTITION BY school ORDER BY term_start_date) AS step,
        greatest(total_students_in_school, 0) AS students,
        CASE WHEN term_label = 'independence' THEN greatest(school_year1_population, 0) ELSE 0 END AS inflow,
        greatest(num_compulsory, 0) AS takers
    FROM current_terms JOIN schools USING (school)
    WHERE compulsory
), pool AS (
    SELECT *, students AS opening FROM flows WHERE step = 1
    UNION ALL
    SELECT f.*, greatest(p.opening + p.inflow - p.takers, 0)
    FROM pool p JOIN flows f ON f.school = p.school AND f.step = p.step + 1
)
SELECT school, term_start_date, opening, inflow, least(takers, opening + inflow) AS outflow,
    opening + inflow - outflow AS closing, takers - outflow AS overdraw
FROM pool
