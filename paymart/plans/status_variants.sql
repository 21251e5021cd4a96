-- Per day, statuses equal to 'done' after trimming and lower-casing but not exactly 'done'.
SELECT CAST(transaction_dt AS DATE) AS transaction_date, status,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(SUM(amount) AS BIGINT) AS native_amount
FROM payments
WHERE lower(trim(status)) = 'done' AND status <> 'done'
GROUP BY CAST(transaction_dt AS DATE), status
