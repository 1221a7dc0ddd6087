-- with: fact_wide
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, store_country,
           CAST(coalesce(sum(product_price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd
    FROM fact_wide WHERE store_key IS NOT NULL GROUP BY 1, 2
)
SELECT m.month, m.store_country, m.revenue_usd, p.revenue_usd AS prev_revenue_usd,
       CAST(m.revenue_usd - p.revenue_usd AS DECIMAL(38,2)) AS change_usd
FROM monthly m LEFT JOIN monthly p
  ON p.store_country IS NOT DISTINCT FROM m.store_country AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
