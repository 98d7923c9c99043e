-- Each numeric column's correlation with the next enrolment, before and after removing school means.
WITH followed AS (
    SELECT school, COLUMNS(* EXCLUDE (id, year, term_start_date, term_label, school))::DOUBLE,
        lead(enrollment_this_term) OVER (PARTITION BY school ORDER BY term_start_date NULLS LAST, id) AS target
    FROM terms_enrollment
    WHERE school IS NOT NULL
), pairs AS (
    SELECT school, column_name,
        CASE WHEN isfinite(cell) AND target IS NOT NULL THEN cell END AS x,
        CASE WHEN isfinite(cell) THEN target END AS y
    FROM followed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (school, target))))
), centred AS (
    SELECT *,
        (x - avg(x) OVER own) * (min(x) OVER own < max(x) OVER own)::INTEGER AS dx,
        (y - avg(y) OVER own) * (min(y) OVER own < max(y) OVER own)::INTEGER AS dy
    FROM pairs
    WINDOW own AS (PARTITION BY column_name, school)
)
SELECT column_name,
    NOT regexp_matches(column_name, '^(enrol|num_)') AS is_feature,
    count(x) AS n,
    CASE WHEN isfinite(corr(x, y)) THEN corr(x, y) END AS corr,
    CASE WHEN isfinite(corr(dx, dy)) THEN corr(dx, dy) END AS within_school_corr
FROM centred
GROUP BY column_name
