-- Row count of each transaction-day partition.
SELECT CAST(transaction_dt AS DATE) AS transaction_date, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM payments GROUP BY CAST(transaction_dt AS DATE)
