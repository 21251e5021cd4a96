-- Money sent and received per account, currency and day, with the running balance.
WITH paid AS (
    SELECT DISTINCT * FROM payments
    WHERE status = 'done' AND currency_code IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL
),
entries AS (
    SELECT account_number_from AS account_number, currency_code, CAST(transaction_dt AS DATE) AS transaction_date, amount AS sent, 0 AS received FROM paid
    UNION ALL
    SELECT account_number_to, currency_code, CAST(transaction_dt AS DATE), 0, amount FROM paid
),
days AS (
    SELECT account_number, currency_code, transaction_date, sum(sent) AS sent, sum(received) AS received
    FROM entries WHERE account_number > 0 GROUP BY ALL
)
SELECT account_number, currency_code, transaction_date,
       CAST(sent AS DECIMAL(38, 0)) AS sent, CAST(received AS DECIMAL(38, 0)) AS received,
       CAST(sum(received - sent) OVER (PARTITION BY account_number, currency_code ORDER BY transaction_date) AS DECIMAL(38, 0)) AS balance
FROM days
