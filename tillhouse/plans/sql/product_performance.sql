-- with: fact_wide
SELECT category_name, price_band, count(*) AS lines, sum(quantity) AS units,
       CAST(sum(product_price_usd) AS DECIMAL(38,2)) AS revenue_usd, CAST(sum(product_cost_usd) AS DECIMAL(38,2)) AS cost_usd,
       CAST(sum(product_gross_margin_usd) AS DECIMAL(38,2)) AS margin_usd
FROM fact_wide WHERE product_key IS NOT NULL GROUP BY category_name, price_band
