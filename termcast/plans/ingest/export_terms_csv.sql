-- The stored terms as they come back from CSV, where NaN and empty text become null.
SELECT * EXCLUDE (id) REPLACE (
    nullif(school, '') AS school,
    nullif(term_label, '') AS term_label,
    CASE WHEN NOT isnan(avg_remaining_credits) THEN avg_remaining_credits END AS avg_remaining_credits)
FROM terms_enrollment
