-- Lags, trend and target of every term once all updates are applied.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), winners AS (
    SELECT * FROM term_updates
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY sent_at DESC, update_id DESC) = 1
), merged AS (
    SELECT school, term_start_date, enrollment_this_term FROM winners
    UNION ALL
    SELECT school, term_start_date, enrollment_this_term
    FROM current_terms ANTI JOIN winners USING (school, term_start_date)
)
SELECT *,
    lag(enrollment_this_term, 1, 0) OVER timeline AS lag1,
    lag(enrollment_this_term, 2, 0) OVER timeline AS lag2,
    lag1 - lag2 AS trend,
    lead(enrollment_this_term) OVER timeline AS enrollment_next_term
FROM merged
WINDOW timeline AS (PARTITION BY school ORDER BY term_start_date)
