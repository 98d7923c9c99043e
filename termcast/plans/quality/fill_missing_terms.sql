WITH reports AS (
    SELECT school, date_trunc('quarter', term_start_date)::DATE AS start, id, enrollment_this_term::DOUBLE AS enrollment
    FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL AND enrollment_this_term IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY school, start)
), calendar AS (
    SELECT school, unnest(generate_series(min(start), max(start), INTERVAL 3 MONTH))::DATE AS start
    FROM reports
    GROUP BY school
)
SELECT c.school,
       c.start AS term_start_date,
       ['republic', 'colors', 'independence', 'festivals'][quarter(c.start)] AS term_label,
       CASE WHEN earlier.start = c.start THEN earlier.id END AS id,
       earlier.enrollment + (later.enrollment - earlier.enrollment) * date_diff('quarter', earlier.start, c.start)
           / greatest(date_diff('quarter', earlier.start, later.start), 1) AS enrollment,
       earlier.start < c.start AS is_filled
FROM calendar c
ASOF JOIN reports earlier ON c.school = earlier.school AND c.start >= earlier.start
ASOF JOIN reports later ON c.school = later.school AND c.start <= later.start
