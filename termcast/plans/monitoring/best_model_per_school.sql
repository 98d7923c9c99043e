-- The model type with the highest r2 at each school.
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
), scores AS (
    SELECT school, model_type, count(*) AS n, avg(abs(miss)) AS mae, 1 - avg(miss * miss) / var_pop(actual) AS r2
    FROM pairs
    GROUP BY school, model_type
    HAVING min(actual) < max(actual)
), tied AS (
    SELECT *, count(*) OVER (PARTITION BY school) AS n_candidates
    FROM scores
    QUALIFY max(r2) OVER (PARTITION BY school) - r2 <= 1e-9
)
SELECT * FROM tied
QUALIFY row_number() OVER (PARTITION BY school ORDER BY
    list_position(['Linear Regression', 'Ridge Regression', 'Random Forest', 'Gradient Boosting'], model_type)
        NULLS LAST,
    model_type) = 1
