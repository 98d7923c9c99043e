-- Each run's mean absolute error in use beside the one it logged.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), live AS (
    SELECT history_id, count(*) AS n, avg(abs(predicted_enrollment - enrollment_this_term)) AS live_mae
    FROM (SELECT DISTINCT * FROM forecast_log) f
    JOIN current_terms t ON t.school = f.school AND t.term_start_date = f.target_date
    WHERE history_id IS NOT NULL AND isfinite(predicted_enrollment) AND issued_at < target_date
        AND enrollment_this_term IS NOT NULL
    GROUP BY history_id
)
SELECT history_id, id IS NOT NULL AS known_run, model_version, n, live_mae,
    CASE WHEN isfinite(mae) THEN mae END AS logged_mae,
    CASE WHEN logged_mae > 0 THEN live_mae / logged_mae END AS mae_ratio
FROM live LEFT JOIN model_history ON id = history_id
