-- with: currency_text
SELECT * FROM currency_text
