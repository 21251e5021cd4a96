-- Distinct good rate lines, fields in file order.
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
),
typed AS (
    SELECT source_file, line_no, raw_record, len(v) AS n_fields,
           v[1] AS r1, v[2] AS r2, v[3] AS r3, v[4] AS r4,
           v[1] AS currency_code,
           v[2] AS currency_code_with,
           CASE WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(v[3], '%Y-%m-%d') AS DATE) END AS date_update,
           CASE WHEN regexp_full_match(v[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(v[4] AS DOUBLE)) THEN TRY_CAST(v[4] AS DOUBLE) END AS currency_with_div
    FROM fields
),
judged AS (
    SELECT *,
        CASE
            WHEN n_fields <> 4 THEN 'field_count'
            WHEN (r3 IS NOT NULL AND date_update IS NULL) OR (r4 IS NOT NULL AND currency_with_div IS NULL) THEN 'bad_cast'
            WHEN r1 IS NULL OR r2 IS NULL OR r3 IS NULL OR r4 IS NULL THEN 'null_violation'
            WHEN strlen(r1) > 200 OR strlen(r2) > 200 THEN 'too_long'
        END AS reason,
        CASE
            WHEN n_fields <> 4 THEN NULL
            WHEN r3 IS NOT NULL AND date_update IS NULL THEN 'date_update'
            WHEN r4 IS NOT NULL AND currency_with_div IS NULL THEN 'currency_with_div'
            WHEN r1 IS NULL THEN 'currency_code'
            WHEN r2 IS NULL THEN 'currency_code_with'
            WHEN r3 IS NULL THEN 'date_update'
            WHEN r4 IS NULL THEN 'currency_with_div'
            WHEN strlen(r1) > 200 THEN 'currency_code'
            WHEN strlen(r2) > 200 THEN 'currency_code_with'
        END AS column_name
    FROM typed
)
SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div FROM judged WHERE reason IS NULL
