-- Totals per term once all updates are applied, and their distance from the stored totals.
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
SELECT term_start_date, count(*) AS n_schools,
    coalesce(sum(m.enrollment_this_term), 0)::BIGINT AS total_enrollment,
    avg(m.enrollment_this_term) AS mean_enrollment,
    (total_enrollment - coalesce(sum(t.enrollment_this_term), 0))::BIGINT AS change_from_stored
FROM merged m LEFT JOIN current_terms t USING (school, term_start_date)
GROUP BY term_start_date
