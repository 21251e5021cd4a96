-- Rate file lines as text fields by position.
WITH fields AS (
    SELECT file_name AS source_file, line_no, line AS raw_record,
           list_transform(
               CASE WHEN line = '' THEN []::VARCHAR[]
                    ELSE regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda t: nullif(CASE WHEN length(t) >= 2 AND t[1] = '"' AND t[-1] = '"'
                                THEN replace(t[2:-2], '""', '"') ELSE t END, '')
           ) AS v
    FROM rate_lines
    WHERE line_no > 1
)
SELECT line_no, v[1] AS field_1, v[2] AS field_2, v[3] AS field_3, v[4] AS field_4, CAST(len(v) AS INTEGER) AS n_fields
FROM fields
