-- Distinct staged payments over all nine columns with their number of copies.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, CAST(COUNT(*) AS BIGINT) AS n_copies
FROM payments
GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt
