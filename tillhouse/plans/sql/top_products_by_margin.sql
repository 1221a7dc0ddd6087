-- with: fact_wide
WITH per_product AS (
    SELECT category_name, product_business_key AS product_key, min(product_name) AS product_name,
           CAST(sum(product_gross_margin_usd) AS DECIMAL(38,2)) AS margin_usd, sum(quantity) AS units
    FROM fact_wide WHERE product_key IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY margin_usd DESC, product_key) AS rank
    FROM per_product WHERE margin_usd IS NOT NULL
)
SELECT category_name, rank, product_key, product_name, margin_usd, units FROM ranked WHERE rank <= 5
