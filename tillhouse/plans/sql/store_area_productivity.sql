-- with: fact_wide
SELECT year(order_date) AS year, store_business_key AS store_key, store_country, store_square_meters AS square_meters,
       CAST(coalesce(sum(product_price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(coalesce(sum(product_price_usd), 0) AS DOUBLE) / store_square_meters AS revenue_per_square_meter
FROM fact_wide
WHERE store_key IS NOT NULL AND product_key IS NOT NULL AND store_square_meters > 0
GROUP BY 1, 2, 3, 4
