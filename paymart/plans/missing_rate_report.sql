-- Eligible payments dropped for want of a same-day rate into '430'.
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
)
SELECT e.transaction_date, e.currency_code, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT e.account_number_from) AS BIGINT) AS n_senders,
       CAST(SUM(e.amount) AS BIGINT) AS native_amount
FROM eligible e
WHERE NOT EXISTS (
    SELECT 1 FROM lookup l WHERE l.currency_code = e.currency_code AND l.transaction_date = e.transaction_date
)
GROUP BY e.transaction_date, e.currency_code
