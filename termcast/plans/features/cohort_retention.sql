-- The size of each study year's cohorts a year later, relative to what it was.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), yearly AS (
    SELECT school, year(term_start_date - INTERVAL 6 MONTH) AS academic_year,
        [school_year1_population, school_year2_population, school_year3_population, school_year4_population] AS heads
    FROM current_terms
    WHERE COLUMNS('_population$') IS NOT NULL
    QUALIFY term_start_date = min(term_start_date) OVER (PARTITION BY school, academic_year)
), cohorts AS (
    SELECT y.school, unnest([1, 2, 3]) AS study_year, unnest(e.heads[1:3]) AS earlier, unnest(y.heads[2:4]) AS later
    FROM yearly y JOIN yearly e ON e.school = y.school AND e.academic_year = y.academic_year - 1
)
SELECT school, study_year, count(*) AS n_cohorts,
    sum(earlier)::BIGINT AS students_before, sum(later)::BIGINT AS students_after,
    students_after / students_before AS retention
FROM cohorts
WHERE earlier > 0 AND later >= 0
GROUP BY school, study_year
