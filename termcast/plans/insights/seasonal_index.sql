-- Each school's mean enrolment per term label, relative to its overall mean.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), known AS (
    SELECT * FROM current_terms WHERE enrollment_this_term IS NOT NULL
), labelled AS (
    SELECT *, avg(enrollment_this_term) OVER (PARTITION BY school) AS school_mean
    FROM known
    WHERE term_label IS NOT NULL
), seasons AS (
    SELECT school, term_label, school_mean, count(*) AS n, sum(enrollment_this_term) / count(*) AS mean_enrollment
    FROM labelled
    GROUP BY ALL
)
SELECT school, term_label, n, mean_enrollment,
    CASE WHEN school_mean > 0 THEN mean_enrollment / school_mean END AS seasonal_index,
    row_number() OVER (PARTITION BY school ORDER BY mean_enrollment DESC, term_label) = 1 AS is_peak
FROM seasons
