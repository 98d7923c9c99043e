-- Each school's last usable return per term, with dates, lags and repaired sums, after the warm-up years.
WITH standing AS (
    SELECT year, term_label, school, enrollment_this_term,
        CASE term_label
            WHEN 'independence' THEN make_date(year, 7, 1) WHEN 'festivals' THEN make_date(year, 10, 1)
            WHEN 'republic' THEN make_date(year + 1, 1, 1) ELSE make_date(year + 1, 4, 1) END AS term_start_date,
        coalesce(school_year1_population, 0) AS school_year1_population,
        coalesce(school_year2_population, 0) AS school_year2_population,
        coalesce(school_year3_population, 0) AS school_year3_population,
        coalesce(school_year4_population, 0) AS school_year4_population,
        coalesce(enrolled_year1, 0) AS enrolled_year1,
        coalesce(enrolled_year2, 0) AS enrolled_year2,
        coalesce(enrolled_year3, 0) AS enrolled_year3,
        coalesce(num_compulsory, 0) AS num_compulsory,
        coalesce(num_ge, 0) AS num_ge,
        coalesce(num_elective, 0) AS num_elective,
        CASE WHEN NOT isnan(avg_remaining_credits) THEN avg_remaining_credits END AS avg_remaining_credits
    FROM term_returns
    WHERE school IS NOT NULL AND enrollment_this_term IS NOT NULL AND year BETWEEN 1900 AND 9998
        AND term_label IN ('independence', 'festivals', 'republic', 'colors')
    QUALIFY row_number() OVER (PARTITION BY school, year, term_label ORDER BY return_id DESC) = 1
), derived AS (
    SELECT *,
        school_year1_population + school_year2_population + school_year3_population + school_year4_population
            AS total_students_in_school,
        enrollment_this_term - enrolled_year1 - enrolled_year2 - enrolled_year3 AS enrolled_year4,
        enrollment_this_term - num_compulsory - num_ge - num_elective AS num_other,
        lag(enrollment_this_term, 1, 0) OVER timeline AS prev_term_enrollment,
        lag(enrollment_this_term, 2, 0) OVER timeline AS prev2_term_enrollment,
        prev_term_enrollment - prev2_term_enrollment AS recent_trend
    FROM standing
    WINDOW timeline AS (PARTITION BY school ORDER BY term_start_date)
)
SELECT term_start_date, year, term_label, school,
    school_year1_population, school_year2_population, school_year3_population, school_year4_population,
    total_students_in_school, enrolled_year1, enrolled_year2, enrolled_year3, enrolled_year4, enrollment_this_term,
    num_compulsory, num_ge, num_elective, num_other,
    avg_remaining_credits, prev_term_enrollment, prev2_term_enrollment, recent_trend
FROM derived
WHERE year >= 2020
