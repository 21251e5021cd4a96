-- First five data lines of every input file.
WITH lines AS (
    SELECT file_name, line_no, line FROM payment_files WHERE line_no > 1
    UNION ALL
    SELECT file_name, line_no, line FROM rate_lines WHERE line_no > 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn FROM lines
)
SELECT file_name, line_no, line FROM ranked WHERE rn <= 5
