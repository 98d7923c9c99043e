-- One row per key after the winning updates have replaced or joined the stored terms.
WITH current_terms AS (
    SELECT * FROM terms_enrollment
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY id DESC) = 1
), winners AS (
    SELECT * FROM term_updates
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY sent_at DESC, update_id DESC) = 1
), confirmed AS (
    SELECT * EXCLUDE (update_id, sent_at) FROM winners INTERSECT SELECT * EXCLUDE (id) FROM current_terms
)
SELECT *, NULL::BIGINT AS update_id, 'untouched' AS action
FROM current_terms ANTI JOIN winners USING (school, term_start_date)
UNION ALL BY NAME
SELECT t.id, w.* EXCLUDE (sent_at), CASE WHEN c.school IS NULL THEN 'updated' ELSE 'unchanged' END AS action
FROM winners w
JOIN current_terms t ON t.school = w.school AND t.term_start_date = w.term_start_date
LEFT JOIN confirmed c ON c.school = w.school AND c.term_start_date = w.term_start_date
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM terms_enrollment) + row_number() OVER (ORDER BY update_id) AS id,
    * EXCLUDE (sent_at), 'inserted' AS action
FROM winners ANTI JOIN current_terms USING (school, term_start_date)
