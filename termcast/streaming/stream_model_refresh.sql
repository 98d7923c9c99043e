-- Ridge weights of enrolment on school size and previous enrolment per term label, from exact integer sums.
WITH observations AS (
    SELECT DISTINCT update_id, term_label,
        enrollment_this_term::HUGEINT AS y, total_students_in_school::HUGEINT AS s, prev_term_enrollment::HUGEINT AS p
    FROM term_updates
    WHERE term_label IS NOT NULL AND y + s + p IS NOT NULL
), scatter AS (
    SELECT term_label, count(*) AS n, avg(y) AS mean_y, avg(s) AS mean_s, avg(p) AS mean_p,
        (n * sum(s * s) - sum(s) * sum(s)) / n + 1 AS ss,
        (n * sum(p * p) - sum(p) * sum(p)) / n + 1 AS pp,
        (n * sum(s * p) - sum(s) * sum(p)) / n AS sp,
        (n * sum(s * y) - sum(s) * sum(y)) / n AS sy,
        (n * sum(p * y) - sum(p) * sum(y)) / n AS py
    FROM observations
    GROUP BY term_label
), solved AS (
    SELECT *, (pp * sy - sp * py) / (ss * pp - sp * sp) AS w_students, (py - sp * w_students) / pp AS w_prev
    FROM scatter
)
SELECT term_label, n, mean_y - w_students * mean_s - w_prev * mean_p AS intercept, w_students, w_prev FROM solved
