-- Staged rates from or into base currency '430'.
SELECT currency_code, currency_code_with, currency_with_div, date_update
FROM rate_history
WHERE currency_code = '430' OR currency_code_with = '430'
