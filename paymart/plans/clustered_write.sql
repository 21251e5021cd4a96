-- All payments rows, as read back from the clustered layout.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt FROM payments
