-- Staged payments of business days 2022-10-10..2022-10-16.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, CAST(transaction_dt AS DATE) AS transaction_date
FROM payments
WHERE CAST(transaction_dt AS DATE) BETWEEN DATE '2022-10-10' AND DATE '2022-10-16'
