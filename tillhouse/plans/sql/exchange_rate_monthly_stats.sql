WITH d AS (SELECT DISTINCT rate_date, currency, exchange FROM fin_exchange_rates WHERE exchange IS NOT NULL),
ranked AS (
    SELECT *, date_trunc('month', rate_date)::DATE AS month,
           row_number() OVER (PARTITION BY currency, date_trunc('month', rate_date) ORDER BY rate_date, exchange) AS first_rn,
           row_number() OVER (PARTITION BY currency, date_trunc('month', rate_date) ORDER BY rate_date DESC, exchange) AS last_rn
    FROM d
)
SELECT currency, month, count(DISTINCT rate_date) AS days, min(exchange) AS min_rate, max(exchange) AS max_rate,
       avg(exchange)::DOUBLE AS avg_rate, max(CASE WHEN first_rn = 1 THEN exchange END) AS first_rate,
       max(CASE WHEN last_rn = 1 THEN exchange END) AS last_rate
FROM ranked GROUP BY currency, month
