-- The daily mart for one business day, with the day (:day) and base currency (:base)
-- bound as query parameters. Payments and rates come from the views payments and
-- rate_history.
WITH eligible AS (
    SELECT DISTINCT
        operation_id, account_number_from, account_number_to, currency_code, country,
        status, transaction_type, amount, transaction_dt,
        CAST(transaction_dt AS DATE) AS transaction_date
    FROM payments
    WHERE status = 'done'
      AND account_number_from > 0
      AND transaction_dt >= CAST(:day AS TIMESTAMP_NTZ)
      AND transaction_dt < CAST(date_add(:day, 1) AS TIMESTAMP_NTZ)
),
lookup AS (
    SELECT currency_code, date_update AS transaction_date, currency_with_div AS rate
    FROM rate_history
    WHERE currency_code_with = :base AND currency_code <> :base AND date_update = :day
    UNION
    SELECT :base AS currency_code, date_update AS transaction_date, 1.0D AS rate
    FROM rate_history
    WHERE currency_code = :base AND date_update = :day
),
by_account AS (
    SELECT e.currency_code, e.transaction_date, e.account_number_from,
           SUM(CAST(e.amount AS DOUBLE) * l.rate) AS amount_total,
           COUNT(e.operation_id) AS cnt_transactions
    FROM eligible e
    JOIN lookup l ON e.currency_code = l.currency_code AND e.transaction_date = l.transaction_date
    GROUP BY e.currency_code, e.transaction_date, e.account_number_from
)
SELECT
    transaction_date AS date_update,
    currency_code AS currency_from,
    SUM(amount_total) AS amount_total,
    SUM(cnt_transactions) AS cnt_transactions,
    AVG(cnt_transactions) AS avg_transactions_per_account,
    COUNT(*) AS cnt_accounts_make_transactions
FROM by_account
GROUP BY transaction_date, currency_code
