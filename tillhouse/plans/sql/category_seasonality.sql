-- with: fact_wide
WITH monthly AS (
    SELECT category_name, is_seasonal, month(order_date) AS month_of_year, coalesce(sum(quantity), 0) AS units
    FROM fact_wide WHERE product_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(units) OVER (PARTITION BY category_name, is_seasonal) <> 0
               THEN units / sum(units) OVER (PARTITION BY category_name, is_seasonal) END AS share
FROM monthly
