-- Per currency, day and sender: converted turnover and count of operation ids.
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
)
SELECT currency_code, transaction_date, account_number_from,
       SUM(CAST(amount AS DOUBLE) * rate) AS amount_total,
       CAST(COUNT(operation_id) AS BIGINT) AS cnt_transactions
FROM converted
GROUP BY currency_code, transaction_date, account_number_from
