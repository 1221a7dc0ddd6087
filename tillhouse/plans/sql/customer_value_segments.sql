-- with: fact_wide
WITH b AS (
    SELECT customer_business_key AS customer_key, max(order_date) AS last_order_date,
           count(DISTINCT order_number) AS orders, CAST(sum(product_price_usd) AS DECIMAL(38,2)) AS spend_usd
    FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY customer_business_key
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders NULLS FIRST) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend_usd NULLS FIRST) - 1) // count(*) OVER () AS spend_score
FROM b
