-- The first update of every key that is not stored, under the ids that follow the stored ones.
WITH first_arrivals AS (
    SELECT * FROM term_updates ANTI JOIN terms_enrollment USING (school, term_start_date)
    WHERE school IS NOT NULL AND term_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY update_id) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM terms_enrollment) + row_number() OVER (ORDER BY update_id) AS id,
    * EXCLUDE (sent_at)
FROM first_arrivals
