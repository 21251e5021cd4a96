-- Charged-back payments and those that passed their money on, with the fewest steps to each.
WITH RECURSIVE paid AS (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0 AND amount > 0 AND transaction_dt IS NOT NULL
),
reached AS (
    SELECT id, account_number_to, transaction_dt, 0 AS hops FROM paid p
    WHERE EXISTS (
        SELECT 1 FROM payments c
        WHERE c.operation_id = p.operation_id AND c.status = 'chargeback' AND c.transaction_dt > p.transaction_dt
    )
    UNION
    SELECT p.id, p.account_number_to, p.transaction_dt, r.hops + 1
    FROM reached r JOIN paid p
      ON p.account_number_from = r.account_number_to
     AND p.transaction_dt > r.transaction_dt AND p.transaction_dt <= r.transaction_dt + INTERVAL 24 HOURS
)
SELECT operation_id, account_number_from, p.account_number_to, currency_code, country, status, transaction_type, amount,
       p.transaction_dt, CAST(min(hops) AS BIGINT) AS hops
FROM reached JOIN paid p USING (id)
GROUP BY ALL
