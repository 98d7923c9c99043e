-- Rows that break a rule, with the names of all rules they break.
WITH summed AS (
    SELECT *,
        coalesce(school_year1_population, 0) + coalesce(school_year2_population, 0)
            + coalesce(school_year3_population, 0) + coalesce(school_year4_population, 0) AS populations,
        coalesce(enrolled_year1, 0) + coalesce(enrolled_year2, 0)
            + coalesce(enrolled_year3, 0) + coalesce(enrolled_year4, 0) AS study_years,
        coalesce(num_compulsory, 0) + coalesce(num_ge, 0)
            + coalesce(num_elective, 0) + coalesce(num_other, 0) AS reason_counts
    FROM terms_enrollment
)
SELECT id, t.school, term_start_date, concat_ws(',',
    CASE WHEN t.school IS NULL OR term_start_date IS NULL THEN 'missing_key' END,
    CASE WHEN t.school IS NOT NULL AND s.school IS NULL THEN 'unknown_school' END,
    CASE WHEN school_year1_population < 0 OR school_year2_population < 0 OR school_year3_population < 0
        OR school_year4_population < 0 OR total_students_in_school < 0 OR enrollment_this_term < 0
        OR enrolled_year1 < 0 OR enrolled_year2 < 0 OR enrolled_year3 < 0 OR enrolled_year4 < 0
        OR num_compulsory < 0 OR num_ge < 0 OR num_elective < 0 OR num_other < 0 THEN 'negative_count' END,
    CASE WHEN total_students_in_school IS DISTINCT FROM populations THEN 'population_sum' END,
    CASE WHEN enrollment_this_term IS DISTINCT FROM study_years THEN 'study_year_sum' END,
    CASE WHEN enrollment_this_term IS DISTINCT FROM reason_counts THEN 'reason_sum' END,
    CASE WHEN (compulsory AND num_ge > 0) OR (NOT compulsory AND num_compulsory > 0) THEN 'reason_not_allowed' END
) AS reasons
FROM summed t LEFT JOIN schools s ON s.school = t.school
WHERE reasons <> ''
