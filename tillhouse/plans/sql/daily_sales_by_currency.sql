-- with: fact_wide
SELECT order_date, exchange_currency, count(*) AS lines, CAST(sum(product_price_usd) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(sum(product_price_local_currency) AS DECIMAL(38,2)) AS revenue_local
FROM fact_wide WHERE exchange_key IS NOT NULL GROUP BY 1, 2
