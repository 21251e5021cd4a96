-- Staged rate keys holding more than one row.
SELECT currency_code, currency_code_with, date_update,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT currency_with_div) AS BIGINT) AS n_rates,
       MIN(currency_with_div) AS min_rate, MAX(currency_with_div) AS max_rate
FROM rate_history
GROUP BY currency_code, currency_code_with, date_update
HAVING COUNT(*) > 1
