-- Keys stored more than once, with their versions and the enrolment of all but their last row.
WITH marked AS (
    SELECT *, id = max(id) OVER (PARTITION BY school, term_start_date) AS is_last FROM terms_enrollment
), versions AS (
    SELECT school, term_start_date, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM terms_enrollment)
    GROUP BY ALL
)
SELECT school, term_start_date, count(*) AS n_rows, n_versions, min(id) AS first_id, max(id) AS last_id,
    coalesce(sum(enrollment_this_term) FILTER (NOT is_last), 0)::BIGINT AS surplus_enrollment
FROM marked JOIN versions USING (school, term_start_date)
GROUP BY school, term_start_date, n_versions
HAVING count(*) > 1
