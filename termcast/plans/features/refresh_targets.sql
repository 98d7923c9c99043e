-- Targets that differ between a build from the stored terms and one with the updates applied.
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
), old_targets AS (
    SELECT school, term_start_date,
        lead(enrollment_this_term) OVER (PARTITION BY school ORDER BY term_start_date) AS old_target
    FROM current_terms
), new_targets AS (
    SELECT school, term_start_date,
        lead(enrollment_this_term) OVER (PARTITION BY school ORDER BY term_start_date) AS new_target
    FROM merged
)
SELECT school, term_start_date, old_target, new_target,
    CASE WHEN old_target IS NULL THEN 'added' WHEN new_target IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new_targets LEFT JOIN old_targets USING (school, term_start_date)
WHERE old_target IS DISTINCT FROM new_target
