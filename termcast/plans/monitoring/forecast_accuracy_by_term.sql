-- Bias and the four metrics of the standing forecasts, per model type and term.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), standing AS (
    SELECT * FROM forecast_log
    WHERE model_type IS NOT NULL AND isfinite(predicted_enrollment) AND issued_at < target_date
    QUALIFY row_number() OVER (
        PARTITION BY model_type, school, target_date ORDER BY issued_at DESC, forecast_id DESC) = 1
), pairs AS (
    SELECT f.*, t.enrollment_this_term AS actual, f.predicted_enrollment - t.enrollment_this_term AS miss
    FROM standing f JOIN current_terms t ON t.school = f.school AND t.term_start_date = f.target_date
    WHERE t.enrollment_this_term IS NOT NULL
)
SELECT model_type, target_date, count(*) AS n, avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2,
    100 * avg(abs(miss) / greatest(actual, 1)) AS mape
FROM pairs
GROUP BY model_type, target_date
