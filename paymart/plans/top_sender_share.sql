-- Per day and currency, converted turnover of the five largest senders and its share.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_date, currency_code
                                 ORDER BY amount_total DESC, account_number_from) AS rn
    FROM by_account WHERE amount_total IS NOT NULL
)
SELECT transaction_date AS date_update, currency_code AS currency_from,
       SUM(CASE WHEN rn <= 5 THEN amount_total END) AS top_amount,
       SUM(amount_total) AS amount_total,
       CASE WHEN SUM(amount_total) = 0 THEN NULL
            ELSE SUM(CASE WHEN rn <= 5 THEN amount_total END) / SUM(amount_total) END AS top_share
FROM ranked
GROUP BY transaction_date, currency_code
