-- Per request: unknown categories, missing numbers and numbers outside the school's history.
WITH ranges AS (
    SELECT school, input, min(x) AS low, max(x) AS high
    FROM (SELECT school, COLUMNS('_population$|credits$|^prev')::DOUBLE FROM terms_enrollment)
    UNPIVOT (x FOR input IN (COLUMNS(* EXCLUDE (school))))
    WHERE isfinite(x)
    GROUP BY ALL
), asked AS (
    SELECT *
    FROM (
        SELECT DISTINCT request_id, school, term_label, COLUMNS('_population$|credits$|^prev')::DOUBLE
        FROM scenario_requests)
    UNPIVOT INCLUDE NULLS (x FOR input IN (COLUMNS(* EXCLUDE (request_id, school, term_label))))
), counted AS (
    SELECT request_id, school, term_label,
        count(*) FILTER (x IS NULL OR NOT isfinite(x))::INTEGER AS n_missing,
        count(*) FILTER (isfinite(x) AND (x < low OR x > high))::INTEGER AS n_out_of_range
    FROM asked LEFT JOIN ranges USING (school, input)
    GROUP BY ALL
)
SELECT request_id,
    NOT EXISTS (FROM terms_enrollment t WHERE t.school = c.school) AS unseen_school,
    NOT EXISTS (FROM terms_enrollment t WHERE t.term_label = c.term_label) AS unseen_term,
    n_missing,
    n_out_of_range,
    n_missing + n_out_of_range = 0 AND EXISTS (FROM terms_enrollment t WHERE t.school = c.school)
        AND EXISTS (FROM terms_enrollment t WHERE t.term_label = c.term_label) AS covered
FROM counted c
