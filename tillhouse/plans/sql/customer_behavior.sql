-- with: fact_wide
SELECT customer_business_key AS customer_key, count(DISTINCT order_number) AS orders, count(*) AS lines,
       coalesce(sum(quantity), 0) AS units, CAST(sum(product_price_usd) AS DECIMAL(38,2)) AS spend_usd,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY customer_business_key
