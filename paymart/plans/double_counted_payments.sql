-- Eligible payments that get two or more distinct rates, per day and currency.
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
per_row AS (
    SELECT transaction_date, currency_code, COUNT(*) AS n
    FROM converted
    GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, transaction_date
)
SELECT transaction_date, currency_code, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(SUM(n - 1) AS BIGINT) AS n_extra
FROM per_row
WHERE n >= 2
GROUP BY transaction_date, currency_code
