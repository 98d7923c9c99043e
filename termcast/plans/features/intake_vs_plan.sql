-- Each year's first-year intake against the planned range and the year before.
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
)
SELECT y.school, y.academic_year, y.heads[1] AS intake, min_intake, max_intake,
    CASE WHEN min_intake IS NULL AND max_intake IS NULL THEN 'unplanned'
        WHEN intake < min_intake THEN 'below' WHEN intake > max_intake THEN 'above' ELSE 'within' END AS status,
    CASE WHEN e.heads[1] > 0 THEN intake / e.heads[1] - 1 END AS growth
FROM yearly y
LEFT JOIN yearly e ON e.school = y.school AND e.academic_year = y.academic_year - 1
LEFT JOIN schools s ON s.school = y.school
