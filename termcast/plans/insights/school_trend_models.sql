-- One least-squares line per school over the quarters since its first term.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), known AS (
    SELECT * FROM current_terms WHERE enrollment_this_term IS NOT NULL
), points AS (
    SELECT school, enrollment_this_term AS y,
        date_diff('quarter', min(term_start_date) OVER (PARTITION BY school), term_start_date) AS x
    FROM known
)
SELECT school, count(*) AS n,
    CASE WHEN max(x) > 0 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN max(x) > 0 THEN regr_slope(y, x) END AS slope,
    CASE WHEN max(x) > 0 AND min(y) < max(y) THEN regr_r2(y, x) END AS r2,
    intercept + slope * (max(x) + 1) AS next_forecast
FROM points
GROUP BY school
