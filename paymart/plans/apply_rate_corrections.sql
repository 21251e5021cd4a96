-- Turnover of published days whose staged rates the rate file corrects, before and after.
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
),
good AS (
    SELECT source_file, line_no, currency_code, currency_code_with, currency_with_div, date_update FROM judged WHERE reason IS NULL
),
staged AS (
    SELECT currency_code, currency_code_with, currency_with_div, date_update FROM rate_history
    UNION ALL
    SELECT DISTINCT currency_code, currency_code_with, currency_with_div, date_update
    FROM good ANTI JOIN rate_history USING (currency_code, currency_code_with, date_update)
),
valid AS (
    SELECT currency_code, currency_code_with, date_update, currency_with_div FROM good WHERE currency_with_div > 0
    QUALIFY row_number() OVER (PARTITION BY currency_code, currency_code_with, date_update ORDER BY source_file DESC, line_no DESC) = 1
),
replaced AS (
    SELECT v.* FROM valid v JOIN staged s USING (currency_code, currency_code_with, date_update)
    GROUP BY ALL HAVING count(*) > 1 OR min(s.currency_with_div) <> v.currency_with_div
),
rates AS (
    SELECT 'old' AS version, currency_code, currency_code_with, currency_with_div, date_update FROM rate_history
    UNION ALL
    SELECT 'new', currency_code, currency_code_with, currency_with_div, date_update
    FROM staged ANTI JOIN replaced USING (currency_code, currency_code_with, date_update)
    UNION ALL
    SELECT 'new', currency_code, currency_code_with, currency_with_div, date_update FROM replaced
),
lookup AS (
    SELECT DISTINCT version, currency_code, date_update, currency_with_div AS rate FROM rates
    WHERE currency_code_with = '430' AND currency_code <> '430'
    UNION
    SELECT version, currency_code, date_update, 1.0 FROM rates WHERE currency_code = '430'
),
eligible AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
           amount, transaction_dt, CAST(transaction_dt AS DATE) AS date_update
    FROM payments WHERE status = 'done' AND account_number_from > 0
),
computed AS (
    SELECT version, date_update, currency_code AS currency_from, sum(amount * rate) AS amount_total
    FROM eligible JOIN lookup USING (currency_code, date_update) GROUP BY ALL
),
mart AS (
    SELECT date_update, currency_from, amount_total FROM daily_metrics
    UNION ALL
    SELECT date_update, currency_from, c.amount_total
    FROM computed c ANTI JOIN daily_metrics USING (date_update, currency_from) WHERE version = 'old'
),
days AS (
    SELECT DISTINCT date_update FROM mart SEMI JOIN replaced USING (date_update)
)
SELECT date_update, currency_from, m.amount_total AS old_amount_total, n.amount_total AS new_amount_total
FROM (SELECT * FROM mart SEMI JOIN days USING (date_update)) m
FULL JOIN (SELECT * FROM computed SEMI JOIN days USING (date_update) WHERE version = 'new') n USING (date_update, currency_from)
