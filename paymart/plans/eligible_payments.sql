-- Completed payments from valid senders on business day 2022-10-20.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt
FROM payments
WHERE status = 'done' AND account_number_from > 0 AND CAST(transaction_dt AS DATE) = DATE '2022-10-20'
