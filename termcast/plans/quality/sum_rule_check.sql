-- How often and by how much each total differs from the sum of its parts.
WITH summed AS (
    SELECT *,
        coalesce(school_year1_population, 0) + coalesce(school_year2_population, 0)
            + coalesce(school_year3_population, 0) + coalesce(school_year4_population, 0) AS populations,
        coalesce(enrolled_year1, 0) + coalesce(enrolled_year2, 0)
            + coalesce(enrolled_year3, 0) + coalesce(enrolled_year4, 0) AS study_years,
        coalesce(num_compulsory, 0) + coalesce(num_ge, 0)
            + coalesce(num_elective, 0) + coalesce(num_other, 0) AS reason_counts
    FROM terms_enrollment
), checks AS (
    SELECT 'population_sum' AS rule, total_students_in_school AS total, populations AS parts FROM summed
    UNION ALL SELECT 'study_year_sum', enrollment_this_term, study_years FROM summed
    UNION ALL SELECT 'reason_sum', enrollment_this_term, reason_counts FROM summed
)
SELECT rule,
    count(parts) AS rows_checked,
    count(parts) FILTER (total IS DISTINCT FROM parts) AS violations,
    count(parts) FILTER (total IS NULL) AS null_totals,
    coalesce(sum(abs(total - parts)), 0)::BIGINT AS abs_mismatch,
    violations = 0 AS passed
FROM (VALUES ('population_sum'), ('study_year_sum'), ('reason_sum')) AS rules(rule) LEFT JOIN checks USING (rule)
GROUP BY rule
