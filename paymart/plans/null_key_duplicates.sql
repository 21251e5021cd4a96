-- Rows with an incomplete merge key staged more than once.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, CAST(COUNT(*) AS BIGINT) AS n_copies
FROM payments
WHERE (operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL OR country IS NULL OR status IS NULL OR transaction_type IS NULL OR transaction_dt IS NULL)
GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt
HAVING COUNT(*) > 1
