-- Complete merge keys staged with two or more amounts, NULL counted as a value.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, transaction_dt,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT amount) + MAX(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_amounts,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM payments
WHERE NOT (operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL OR country IS NULL OR status IS NULL OR transaction_type IS NULL OR transaction_dt IS NULL)
GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, transaction_dt
HAVING COUNT(DISTINCT amount) + MAX(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) >= 2
