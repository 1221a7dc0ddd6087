-- with: fact_wide
SELECT customer_country, customer_continent, count(DISTINCT customer_business_key) AS customers, count(*) AS lines,
       CAST(sum(product_price_usd) AS DECIMAL(38,2)) AS revenue_usd
FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY 1, 2
