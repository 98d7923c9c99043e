-- Updates and their sum-rule violations per day of sending.
WITH summed AS (
    SELECT *,
        coalesce(school_year1_population, 0) + coalesce(school_year2_population, 0)
            + coalesce(school_year3_population, 0) + coalesce(school_year4_population, 0) AS populations,
        coalesce(enrolled_year1, 0) + coalesce(enrolled_year2, 0)
            + coalesce(enrolled_year3, 0) + coalesce(enrolled_year4, 0) AS study_years,
        coalesce(num_compulsory, 0) + coalesce(num_ge, 0)
            + coalesce(num_elective, 0) + coalesce(num_other, 0) AS reason_counts
    FROM (SELECT DISTINCT * FROM term_updates)
), judged AS (
    SELECT sent_at::DATE AS sent_day,
        total_students_in_school IS DISTINCT FROM populations AS bad_population,
        enrollment_this_term IS DISTINCT FROM study_years AS bad_study_years,
        enrollment_this_term IS DISTINCT FROM reason_counts AS bad_reasons
    FROM summed
)
SELECT sent_day, count(*) AS n_updates,
    count(*) FILTER (bad_population) AS population_violations,
    count(*) FILTER (bad_study_years) AS study_year_violations,
    count(*) FILTER (bad_reasons) AS reason_violations,
    count(*) FILTER (bad_population OR bad_study_years OR bad_reasons) AS n_bad
FROM judged
GROUP BY sent_day
