-- Published mart against a recomputation for the published days.
WITH eligible AS (
    SELECT DISTINCT
        operation_id, account_number_from, account_number_to, currency_code, country,
        status, transaction_type, amount, transaction_dt,
        CAST(transaction_dt AS DATE) AS transaction_date
    FROM payments
    WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
),
lookup AS (
    SELECT DISTINCT currency_code, date_update AS transaction_date, currency_with_div AS rate
    FROM rate_history
    WHERE currency_code_with = '430' AND currency_code <> '430'
    UNION
    SELECT DISTINCT '430' AS currency_code, date_update AS transaction_date, 1.0 AS rate
    FROM rate_history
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
),
r AS (SELECT * FROM mart WHERE date_update IN (SELECT date_update FROM daily_metrics)),
p AS (SELECT * FROM daily_metrics)
SELECT coalesce(p.date_update, r.date_update) AS date_update,
       coalesce(p.currency_from, r.currency_from) AS currency_from,
       p.amount_total AS published_amount_total,
       r.amount_total AS recomputed_amount_total,
       p.cnt_transactions AS published_cnt_transactions,
       r.cnt_transactions AS recomputed_cnt_transactions,
       CASE
           WHEN p.date_update IS NULL THEN 'unpublished'
           WHEN r.date_update IS NULL THEN 'vanished'
           WHEN (p.amount_total IS NULL) <> (r.amount_total IS NULL)
             OR abs(p.amount_total - r.amount_total) > 1e-9 * greatest(abs(p.amount_total), abs(r.amount_total))
             OR p.cnt_transactions IS DISTINCT FROM r.cnt_transactions
             OR (p.avg_transactions_per_account IS NULL) <> (r.avg_transactions_per_account IS NULL)
             OR abs(p.avg_transactions_per_account - r.avg_transactions_per_account)
                > 1e-9 * greatest(abs(p.avg_transactions_per_account), abs(r.avg_transactions_per_account))
             OR p.cnt_accounts_make_transactions IS DISTINCT FROM r.cnt_accounts_make_transactions
           THEN 'changed'
           ELSE 'same'
       END AS state
FROM p FULL OUTER JOIN r ON p.date_update = r.date_update AND p.currency_from = r.currency_from
