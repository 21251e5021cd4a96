-- Every payment joined to every rate quoted from its currency on its calendar day.
SELECT p.operation_id, p.account_number_from, p.account_number_to, p.currency_code, p.country,
       p.status, p.transaction_type, p.amount, p.transaction_dt, r.currency_code_with, r.currency_with_div
FROM payments p
JOIN rate_history r ON p.currency_code = r.currency_code AND CAST(p.transaction_dt AS DATE) = r.date_update
