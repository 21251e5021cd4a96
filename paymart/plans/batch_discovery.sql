-- Numbered batch files with data line counts, header-only files and the first gap.
WITH files AS (
    SELECT file_name,
           CAST(regexp_extract(file_name, '^transactions_batch_([1-9][0-9]*)\.csv$', 1) AS BIGINT) AS batch_no,
           CAST(COUNT(CASE WHEN line_no > 1 THEN 1 END) AS BIGINT) AS data_lines
    FROM payment_files
    WHERE regexp_full_match(file_name, 'transactions_batch_[1-9][0-9]*\.csv')
    GROUP BY file_name
)
SELECT batch_no, file_name, data_lines, data_lines = 0 AS header_only,
       batch_no = row_number() OVER (ORDER BY batch_no) AS loadable
FROM files
