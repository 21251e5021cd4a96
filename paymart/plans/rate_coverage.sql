-- Per rate day: base quotes, currencies quoting into '430', conflicting keys.
WITH pairs AS (
    SELECT date_update, currency_code, currency_code_with, COUNT(*) AS n
    FROM rate_history
    GROUP BY date_update, currency_code, currency_code_with
)
SELECT date_update,
       bool_or(currency_code = '430') AS base_quotes,
       CAST(COUNT(DISTINCT CASE WHEN currency_code_with = '430' AND currency_code <> '430' THEN currency_code END) AS BIGINT) AS n_to_base,
       CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT) AS n_conflicting_keys
FROM pairs
GROUP BY date_update
