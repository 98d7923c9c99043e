-- The four metrics of three forecasts made from each school's earlier enrolments.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), forecasts AS (
    SELECT 'last_term' AS baseline, enrollment_this_term AS actual,
        lag(enrollment_this_term) OVER (PARTITION BY school ORDER BY term_start_date)::DOUBLE AS forecast
    FROM current_terms
    UNION ALL
    SELECT 'same_term_last_year', t.enrollment_this_term, e.enrollment_this_term
    FROM current_terms t JOIN current_terms e
        ON e.school = t.school AND year(e.term_start_date) = year(t.term_start_date) - 1
        AND month(e.term_start_date) = month(t.term_start_date) AND day(e.term_start_date) = day(t.term_start_date)
    UNION ALL
    SELECT 'running_mean', enrollment_this_term, avg(enrollment_this_term) OVER (
        PARTITION BY school ORDER BY term_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    FROM current_terms
), pairs AS (
    SELECT baseline, actual, forecast - actual AS miss FROM forecasts WHERE miss IS NOT NULL
)
SELECT baseline, count(miss) AS n,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2,
    100 * avg(abs(miss) / greatest(actual, 1)) AS mape
FROM (VALUES ('last_term'), ('same_term_last_year'), ('running_mean')) AS baselines(baseline)
LEFT JOIN pairs USING (baseline)
GROUP BY baseline
