-- Terms whose reported lags or trend differ from the recomputed ones.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
)
SELECT id, school, term_start_date, prev_term_enrollment, prev2_term_enrollment, recent_trend,
    lag(enrollment_this_term, 1, 0) OVER timeline AS expected_prev,
    lag(enrollment_this_term, 2, 0) OVER timeline AS expected_prev2,
    expected_prev - expected_prev2 AS expected_trend
FROM current_terms
WINDOW timeline AS (PARTITION BY school ORDER BY term_start_date)
QUALIFY prev_term_enrollment IS DISTINCT FROM expected_prev OR prev2_term_enrollment IS DISTINCT FROM expected_prev2
    OR recent_trend IS DISTINCT FROM expected_trend
