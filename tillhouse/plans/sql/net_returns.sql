-- with: fact_wide
SELECT year(order_date) AS year, store_business_key AS store_key,
       CAST(coalesce(sum(product_price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(coalesce(sum(product_cost_usd), 0) AS DECIMAL(38,2)) AS cost_usd,
       CAST(coalesce(sum(product_price_usd), 0) - coalesce(sum(product_cost_usd), 0) AS DECIMAL(38,2)) AS net_usd
FROM fact_wide WHERE store_key IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2
