-- The last-sent update of every key, and how many different updates the key had.
SELECT *, count(*) OVER (PARTITION BY school, term_start_date) AS n_updates
FROM (SELECT DISTINCT * FROM term_updates)
WHERE school IS NOT NULL AND term_start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school, term_start_date ORDER BY sent_at DESC, update_id DESC) = 1
