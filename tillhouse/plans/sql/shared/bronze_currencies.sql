-- with: currency_text
-- Bronze currencies: integers from trimmed text, rows over a text length limit rejected.
SELECT TRY_CAST(trim(currency_key, ' ') AS INTEGER) AS currency_key, country, currency_name, iso_code,
       currency_symbol, active_status, TRY_CAST(trim(decimal_digits, ' ') AS INTEGER) AS decimal_digits
FROM currency_text
WHERE coalesce(length(country) <= 100, true) AND coalesce(length(currency_name) <= 100, true)
  AND coalesce(length(iso_code) <= 3, true) AND coalesce(length(currency_symbol) <= 5, true)
  AND coalesce(length(active_status) <= 6, true)
