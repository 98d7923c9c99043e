-- Each enrolment split 45 : 35 : 15 : 5 by rounding the cumulative shares.
WITH counted AS (
    SELECT id, enrollment_this_term,
        CASE WHEN enrollment_this_term >= 0 THEN enrollment_this_term::DECIMAL(30, 0) END AS students
    FROM terms_enrollment
)
SELECT id, enrollment_this_term,
    round(students * 0.45)::BIGINT AS planned_year1,
    (round(students * 0.80) - round(students * 0.45))::BIGINT AS planned_year2,
    (round(students * 0.95) - round(students * 0.80))::BIGINT AS planned_year3,
    (students - round(students * 0.95))::BIGINT AS planned_year4
FROM counted
