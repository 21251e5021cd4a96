-- Quarantined lines per file and reason over the batch files and the rate file.
WITH tx_fields AS (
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
tx_typed AS (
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
    FROM tx_fields
),
tx_judged AS (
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
    FROM tx_typed
),
rt_fields AS (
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
rt_typed AS (
    SELECT source_file, line_no, raw_record, len(v) AS n_fields,
           v[1] AS r1, v[2] AS r2, v[3] AS r3, v[4] AS r4,
           v[1] AS currency_code,
           v[2] AS currency_code_with,
           CASE WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(v[3], '%Y-%m-%d') AS DATE) END AS date_update,
           CASE WHEN regexp_full_match(v[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(v[4] AS DOUBLE)) THEN TRY_CAST(v[4] AS DOUBLE) END AS currency_with_div
    FROM rt_fields
),
rt_judged AS (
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
    FROM rt_typed
),
rej AS (
    SELECT source_file, raw_record, reason FROM tx_judged WHERE reason IS NOT NULL
    UNION ALL
    SELECT source_file, raw_record, reason FROM rt_judged WHERE reason IS NOT NULL
)
SELECT source_file, reason, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(DISTINCT raw_record) AS BIGINT) AS n_distinct_records
FROM rej GROUP BY source_file, reason
