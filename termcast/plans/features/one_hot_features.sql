-- Each request's two category slots and its nine numbers.
WITH school_slots AS (
    SELECT school, row_number() OVER (ORDER BY school) - 1 AS school_slot
    FROM (SELECT DISTINCT school FROM terms_enrollment WHERE school IS NOT NULL)
), term_slots AS (
    SELECT term_label, (SELECT count(*) FROM school_slots) + row_number() OVER (ORDER BY term_label) - 1 AS term_slot
    FROM (SELECT DISTINCT term_label FROM terms_enrollment WHERE term_label IS NOT NULL)
)
SELECT request_id,
    (SELECT count(*) FROM school_slots) + (SELECT count(*) FROM term_slots) + 9 AS vector_size,
    school_slot,
    term_slot,
    [
        school_year1_population, school_year2_population, school_year3_population, school_year4_population,
        school_year1_population + school_year2_population + school_year3_population + school_year4_population,
        CASE WHEN isfinite(avg_remaining_credits) THEN avg_remaining_credits END,
        prev_term_enrollment, prev2_term_enrollment, prev_term_enrollment - prev2_term_enrollment
    ]::DOUBLE[] AS numeric_values
FROM (SELECT DISTINCT * FROM scenario_requests)
LEFT JOIN school_slots USING (school)
LEFT JOIN term_slots USING (term_label)
