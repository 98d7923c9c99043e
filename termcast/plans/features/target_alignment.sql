-- How many quarters lie between each modelling row and the row that supplies its target.
WITH followed AS (
    SELECT school, date_diff('quarter', term_start_date, lead(term_start_date) OVER timeline) AS distance
    FROM terms_enrollment
    WHERE school IS NOT NULL
    WINDOW timeline AS (PARTITION BY school ORDER BY term_start_date NULLS LAST, id)
    QUALIFY lead(enrollment_this_term) OVER timeline IS NOT NULL
)
SELECT school, count(*) AS n_targets,
    count(*) FILTER (distance = 1) AS next_term,
    count(*) FILTER (distance = 0) AS same_term,
    count(*) FILTER (distance > 1) AS after_gap,
    count(*) FILTER (distance IS NULL) AS undated,
    next_term / n_targets AS aligned_share
FROM followed
GROUP BY school
