-- The first twenty rows and the table's size.
SELECT row_number() OVER (ORDER BY id)::INTEGER AS position, *, count(*) OVER () AS total_rows,
    (SELECT count(*) FROM (DESCRIBE terms_enrollment))::INTEGER AS total_columns
FROM terms_enrollment
QUALIFY position <= 20
