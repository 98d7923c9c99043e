-- Delivered lines that cannot be loaded, with the first reason that applies.
WITH numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM term_files)
), cut AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS raw FROM numbered
), split AS (
    SELECT file_id, line_no, line,
        CASE WHEN array_to_string(raw, ',') = line
            THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN raw] END AS fields
    FROM cut
), data_lines AS (
    SELECT d.*, h.fields AS names
    FROM split d JOIN split h ON h.file_id = d.file_id AND h.line_no = 1
    WHERE d.line_no > 1 AND d.line <> ''
), bad_values AS (
    SELECT DISTINCT file_id, line_no, true AS has_bad_value
    FROM (SELECT file_id, line_no, unnest(names) AS name, unnest(fields) AS field FROM data_lines)
    WHERE field <> '' AND NOT coalesce(CASE
        WHEN name IN ('school', 'term_label') THEN true
        WHEN name = 'term_start_date'
            THEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND try_cast(field AS DATE) >= DATE '0001-01-01'
        WHEN name = 'avg_remaining_credits'
            THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE))
        ELSE regexp_full_match(field, '[+-]?\d+(\.0)?') AND try_cast(split_part(field, '.', 1) AS BIGINT) IS NOT NULL
    END, false)
), judged AS (
    SELECT *, CASE
        WHEN names IS NULL OR len(names) <> len(list_intersect(names, [
            'term_start_date', 'year', 'term_label', 'school', 'school_year1_population', 'school_year2_population',
            'school_year3_population', 'school_year4_population', 'total_students_in_school', 'enrolled_year1',
            'enrolled_year2', 'enrolled_year3', 'enrolled_year4', 'enrollment_this_term', 'num_compulsory',
            'num_ge', 'num_elective', 'num_other', 'avg_remaining_credits', 'prev_term_enrollment',
            'prev2_term_enrollment', 'recent_trend'])) THEN 'header'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'field_count'
        WHEN has_bad_value THEN 'value' END AS reason
    FROM data_lines LEFT JOIN bad_values USING (file_id, line_no)
)
SELECT file_id, line_no, reason, line FROM judged WHERE reason IS NOT NULL
