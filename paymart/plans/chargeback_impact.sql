-- Turnover per day and currency, and how much of it was charged back later.
WITH lookup AS (
    SELECT DISTINCT currency_code, date_update, currency_with_div AS rate FROM rate_history
    WHERE currency_code_with = '430' AND currency_code <> '430'
    UNION
    SELECT DISTINCT currency_code, date_update, 1.0 FROM rate_history WHERE currency_code = '430'
),
paid AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT * FROM payments WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
    )
),
pairs AS (
    SELECT p.*, l.date_update, l.rate,
           EXISTS (SELECT 1 FROM payments c WHERE c.status = 'chargeback' AND c.operation_id = p.operation_id
                   AND c.transaction_dt > p.transaction_dt) AS is_back
    FROM paid p JOIN lookup l ON l.currency_code = p.currency_code AND l.date_update = CAST(p.transaction_dt AS DATE)
)
SELECT date_update, currency_code AS currency_from, sum(amount * rate) AS amount_total,
       count(DISTINCT id) FILTER (WHERE is_back) AS n_charged_back,
       coalesce(sum(amount * rate) FILTER (WHERE is_back), 0.0) AS amount_charged_back
FROM pairs GROUP BY ALL
