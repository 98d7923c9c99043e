-- Students by study year and by reason, per term and kind of school.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), kinds AS (
    SELECT term_start_date, COLUMNS('^enrolled_year|^num_'),
        CASE compulsory WHEN true THEN 'compulsory' WHEN false THEN 'voluntary' ELSE 'unknown' END AS school_kind
    FROM current_terms LEFT JOIN schools USING (school)
), sums AS (
    SELECT term_start_date, school_kind,
        CASE WHEN component LIKE 'num%' THEN 'reason' ELSE 'study_year' END AS breakdown,
        component, count(*) AS n_schools, coalesce(sum(cell), 0)::BIGINT AS students
    FROM kinds UNPIVOT INCLUDE NULLS (cell FOR component IN (COLUMNS('^enrolled_year|^num_')))
    GROUP BY ALL
)
SELECT *, students / nullif(sum(students) OVER (PARTITION BY term_start_date, school_kind, breakdown), 0) AS share
FROM sums
