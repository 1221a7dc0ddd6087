-- with: fact_wide
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, store_country, store_business_key AS store_key,
           CAST(coalesce(sum(product_price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd
    FROM fact_wide WHERE store_key IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, store_country ORDER BY revenue_usd DESC, store_key) AS rank
    FROM monthly
)
SELECT month, store_country, rank, store_key, revenue_usd FROM ranked WHERE rank <= 3
