-- Per currency over 2022-10-01..2022-10-31, senders counted once across the range.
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
per_sender AS (
    SELECT currency_code, account_number_from,
           SUM(CAST(amount AS DOUBLE) * rate) AS s, COUNT(operation_id) AS c
    FROM converted
    WHERE transaction_date BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
    GROUP BY currency_code, account_number_from
)
SELECT currency_code AS currency_from, SUM(s) AS amount_total, CAST(SUM(c) AS BIGINT) AS cnt_transactions,
       AVG(c) AS avg_transactions_per_account, CAST(COUNT(*) AS BIGINT) AS cnt_accounts
FROM per_sender
GROUP BY currency_code
