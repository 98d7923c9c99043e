-- The three values that a repair may change, and whether it does.
WITH repaired AS (
    SELECT *,
        coalesce(school_year1_population, 0) + coalesce(school_year2_population, 0)
            + coalesce(school_year3_population, 0) + coalesce(school_year4_population, 0) AS new_total,
        CASE WHEN enrollment_this_term IS NULL THEN enrolled_year4 ELSE enrollment_this_term
            - coalesce(enrolled_year1, 0) - coalesce(enrolled_year2, 0) - coalesce(enrolled_year3, 0) END AS new_year4,
        CASE WHEN enrollment_this_term IS NULL THEN num_other ELSE enrollment_this_term
            - coalesce(num_compulsory, 0) - coalesce(num_ge, 0) - coalesce(num_elective, 0) END AS new_other
    FROM terms_enrollment
)
SELECT id, enrollment_this_term,
    new_total AS total_students_in_school, new_year4 AS enrolled_year4, new_other AS num_other,
    new_total IS DISTINCT FROM r.total_students_in_school OR new_year4 IS DISTINCT FROM r.enrolled_year4
        OR new_other IS DISTINCT FROM r.num_other AS changed
FROM repaired r
