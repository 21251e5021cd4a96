-- Mart rows run dates 2022-10-01..2022-11-01 insert (business days 2022-09-30..2022-10-31).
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
)
SELECT * FROM mart m
WHERE m.date_update BETWEEN DATE '2022-09-30' AND DATE '2022-10-31'
  AND NOT EXISTS (
      SELECT 1 FROM daily_metrics d WHERE d.date_update = m.date_update AND d.currency_from = m.currency_from
  )
