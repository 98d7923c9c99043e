-- Rows whose date is not the start of their year and term.
SELECT id, term_start_date, year, term_label,
    CASE WHEN year BETWEEN 1900 AND 9998 THEN CASE term_label
        WHEN 'independence' THEN make_date(year, 7, 1) WHEN 'festivals' THEN make_date(year, 10, 1)
        WHEN 'republic' THEN make_date(year + 1, 1, 1) WHEN 'colors' THEN make_date(year + 1, 4, 1)
    END END AS expected_date,
    year(term_start_date - INTERVAL 6 MONTH) AS date_year,
    ['republic', 'colors', 'independence', 'festivals'][quarter(term_start_date)] AS date_label
FROM terms_enrollment
WHERE NOT coalesce(term_start_date = expected_date, false)
