-- Text values of batch lines over their byte limits.
WITH fields AS (
    SELECT file_name AS source_file, line_no, line AS raw_record,
           list_transform(
               CASE WHEN line = '' THEN []::VARCHAR[]
                    ELSE regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda t: nullif(CASE WHEN length(t) >= 2 AND t[1] = '"' AND t[-1] = '"'
                                THEN replace(t[2:-2], '""', '"') ELSE t END, '')
           ) AS v
    FROM payment_files
    WHERE line_no > 1
),
typed AS (
    SELECT source_file, line_no, raw_record, len(v) AS n_fields,
           v[1] AS r1, v[2] AS r2, v[3] AS r3, v[4] AS r4, v[5] AS r5,
           v[6] AS r6, v[7] AS r7, v[8] AS r8, v[9] AS r9,
           v[1] AS operation_id,
           CASE WHEN regexp_full_match(v[2], '-?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS account_number_from,
           CASE WHEN regexp_full_match(v[3], '-?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS account_number_to,
           v[4] AS currency_code,
           v[5] AS country,
           v[6] AS status,
           v[7] AS transaction_type,
           CASE WHEN regexp_full_match(v[8], '-?[0-9]+') THEN TRY_CAST(v[8] AS BIGINT) END AS amount,
           CASE WHEN regexp_full_match(v[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(v[9], '%Y-%m-%d %H:%M:%S') END AS transaction_dt
    FROM fields
),
judged AS (
    SELECT *,
        CASE
            WHEN n_fields <> 9 THEN 'field_count'
            WHEN (r2 IS NOT NULL AND account_number_from IS NULL) OR (r3 IS NOT NULL AND account_number_to IS NULL)
              OR (r8 IS NOT NULL AND amount IS NULL) OR (r9 IS NOT NULL AND transaction_dt IS NULL) THEN 'bad_cast'
            WHEN coalesce(strlen(r1), 0) > 60 OR coalesce(strlen(r4), 0) > 200 OR coalesce(strlen(r5), 0) > 30
              OR coalesce(strlen(r6), 0) > 30 OR coalesce(strlen(r7), 0) > 30 THEN 'too_long'
        END AS reason,
        CASE
            WHEN n_fields <> 9 THEN NULL
            WHEN r2 IS NOT NULL AND account_number_from IS NULL THEN 'account_number_from'
            WHEN r3 IS NOT NULL AND account_number_to IS NULL THEN 'account_number_to'
            WHEN r8 IS NOT NULL AND amount IS NULL THEN 'amount'
            WHEN r9 IS NOT NULL AND transaction_dt IS NULL THEN 'transaction_dt'
            WHEN coalesce(strlen(r1), 0) > 60 THEN 'operation_id'
            WHEN coalesce(strlen(r4), 0) > 200 THEN 'currency_code'
            WHEN coalesce(strlen(r5), 0) > 30 THEN 'country'
            WHEN coalesce(strlen(r6), 0) > 30 THEN 'status'
            WHEN coalesce(strlen(r7), 0) > 30 THEN 'transaction_type'
        END AS column_name
    FROM typed
),
lengths AS (
    SELECT source_file, line_no, 'operation_id' AS column_name, strlen(r1) AS byte_length, 60 AS lim FROM judged WHERE n_fields = 9
    UNION ALL SELECT source_file, line_no, 'currency_code', strlen(r4), 200 FROM judged WHERE n_fields = 9
    UNION ALL SELECT source_file, line_no, 'country', strlen(r5), 30 FROM judged WHERE n_fields = 9
    UNION ALL SELECT source_file, line_no, 'status', strlen(r6), 30 FROM judged WHERE n_fields = 9
    UNION ALL SELECT source_file, line_no, 'transaction_type', strlen(r7), 30 FROM judged WHERE n_fields = 9
)
SELECT source_file, line_no, column_name, CAST(byte_length AS INTEGER) AS byte_length
FROM lengths WHERE byte_length > lim
