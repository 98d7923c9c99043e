-- Every row's features with the enrolment of its school's next row.
SELECT id, school, term_label,
    school_year1_population, school_year2_population, school_year3_population, school_year4_population,
    total_students_in_school, avg_remaining_credits, prev_term_enrollment, prev2_term_enrollment, recent_trend,
    lead(enrollment_this_term) OVER (PARTITION BY school ORDER BY term_start_date NULLS LAST, id)
        AS enrollment_next_term
FROM terms_enrollment
WHERE school IS NOT NULL
QUALIFY enrollment_next_term IS NOT NULL
