-- Mart rows run date 2022-11-02 publishes after staging the rate file and the batch files.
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
good AS (
    SELECT source_file, line_no, operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt FROM judged WHERE reason IS NULL
),
deduped AS (
    SELECT DISTINCT CAST(regexp_extract(source_file, '^transactions_batch_([1-9][0-9]*)\.csv$', 1) AS BIGINT) AS batch_no,
           source_file, operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt
    FROM good
),
keyed AS (
    SELECT *, CASE WHEN (operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL OR country IS NULL OR status IS NULL OR transaction_type IS NULL OR transaction_dt IS NULL) THEN amount END AS key_amount
    FROM deduped
),
ranked AS (
    SELECT *, min(batch_no) OVER (PARTITION BY operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, transaction_dt, key_amount) AS first_batch FROM keyed
),
earliest AS (
    SELECT * FROM ranked WHERE batch_no = first_batch
),
target AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, transaction_dt, CASE WHEN (operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL OR country IS NULL OR status IS NULL OR transaction_type IS NULL OR transaction_dt IS NULL) THEN amount END AS key_amount FROM payments
),
inserted AS (
    SELECT e.* FROM earliest e
    WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.operation_id IS NOT DISTINCT FROM e.operation_id AND t.account_number_from IS NOT DISTINCT FROM e.account_number_from AND t.account_number_to IS NOT DISTINCT FROM e.account_number_to AND t.currency_code IS NOT DISTINCT FROM e.currency_code AND t.country IS NOT DISTINCT FROM e.country AND t.status IS NOT DISTINCT FROM e.status AND t.transaction_type IS NOT DISTINCT FROM e.transaction_type AND t.transaction_dt IS NOT DISTINCT FROM e.transaction_dt AND t.key_amount IS NOT DISTINCT FROM e.key_amount)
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
rt_good AS (
    SELECT DISTINCT currency_code, currency_code_with, currency_with_div, date_update FROM rt_judged WHERE reason IS NULL
),
rates_all AS (
    SELECT currency_code, currency_code_with, currency_with_div, date_update FROM rate_history
    UNION ALL
    SELECT g.* FROM rt_good g
    WHERE NOT EXISTS (
        SELECT 1 FROM rate_history h
        WHERE h.currency_code = g.currency_code AND h.currency_code_with = g.currency_code_with
          AND h.date_update = g.date_update
    )
),
payments_all AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt FROM payments
    UNION ALL
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt FROM inserted
),
eligible AS (
    SELECT DISTINCT
        operation_id, account_number_from, account_number_to, currency_code, country,
        status, transaction_type, amount, transaction_dt,
        CAST(transaction_dt AS DATE) AS transaction_date
    FROM payments_all
    WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
),
lookup AS (
    SELECT DISTINCT currency_code, date_update AS transaction_date, currency_with_div AS rate
    FROM rates_all
    WHERE currency_code_with = '430' AND currency_code <> '430'
    UNION
    SELECT DISTINCT '430' AS currency_code, date_update AS transaction_date, 1.0 AS rate
    FROM rates_all
    WHERE currency_code = '430'
),
converted AS (
    SELECT e.*, l.rate
    FROM eligible e
    JOIN lookup l ON e.currency_code = l.currency_code AND e.transaction_date = l.transaction_date
),
by_account AS (
    SELECT currency_code, transaction_date, account_number_from,
           SUM(CAST(amount AS DOUBLE) * rate) AS amount_total,
           COUNT(operation_id) AS cnt_transactions
    FROM converted
    GROUP BY currency_code, transaction_date, account_number_from
),
mart AS (
SELECT
    transaction_date AS date_update,
    currency_code AS currency_from,
    SUM(amount_total) AS amount_total,
    CAST(SUM(cnt_transactions) AS BIGINT) AS cnt_transactions,
    AVG(cnt_transactions) AS avg_transactions_per_account,
    CAST(COUNT(*) AS BIGINT) AS cnt_accounts_make_transactions
FROM by_account
GROUP BY transaction_date, currency_code
)
SELECT * FROM mart m
WHERE m.date_update = DATE '2022-11-01'
  AND NOT EXISTS (
      SELECT 1 FROM daily_metrics d WHERE d.date_update = m.date_update AND d.currency_from = m.currency_from
  )
