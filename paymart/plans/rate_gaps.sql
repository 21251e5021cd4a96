-- Currency-days with completed payments but no same-day rate into '430', with the
-- last earlier day that had one and how far back it lies.
WITH paid AS (
    SELECT DISTINCT currency_code, CAST(transaction_dt AS DATE) AS d
    FROM payments
    WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL AND currency_code IS NOT NULL
),
quoted AS (
    SELECT DISTINCT currency_code, date_update AS d FROM rate_history
    WHERE currency_code_with = '430' AND currency_code <> '430'
    UNION
    SELECT DISTINCT '430', date_update FROM rate_history WHERE currency_code = '430'
)
SELECT p.d AS transaction_date, p.currency_code,
       (SELECT max(q.d) FROM quoted q WHERE q.currency_code = p.currency_code AND q.d < p.d) AS last_quote_day,
       CAST(datediff('day', (SELECT max(q.d) FROM quoted q WHERE q.currency_code = p.currency_code AND q.d < p.d), p.d) AS INTEGER) AS days_back
FROM paid p
WHERE NOT EXISTS (SELECT 1 FROM quoted q WHERE q.currency_code = p.currency_code AND q.d = p.d)
