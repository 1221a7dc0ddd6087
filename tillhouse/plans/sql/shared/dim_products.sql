-- with: silver_products, silver_subcategories, silver_categories
WITH flat AS (
    SELECT p.product_key, p.product_name, p.brand, p.color, p.unit_cost_usd, p.unit_price_usd,
           p.unit_price_usd - p.unit_cost_usd AS gross_margin,
           CASE WHEN p.unit_price_usd <= 75 THEN 'Low' WHEN p.unit_price_usd <= 275 THEN 'Medium' ELSE 'High' END AS price_band,
           c.category_key, c.category_name, c.category_manager, c.category_type, c.is_seasonal, c.launch_year,
           p.subcategory_key, s.subcategory, s.subcategory_manager, s.target_market_segment, s.avg_unit_price
    FROM silver_products p
    LEFT JOIN silver_subcategories s ON p.subcategory_key = s.subcategory_key
    LEFT JOIN silver_categories c ON s.category_key = c.category_key
)
SELECT row_number() OVER (ORDER BY product_key NULLS FIRST, product_name NULLS FIRST, brand NULLS FIRST,
           color NULLS FIRST, unit_cost_usd NULLS FIRST, unit_price_usd NULLS FIRST, gross_margin NULLS FIRST,
           price_band NULLS FIRST, category_key NULLS FIRST, category_name NULLS FIRST, category_manager NULLS FIRST,
           category_type NULLS FIRST, is_seasonal NULLS FIRST, launch_year NULLS FIRST, subcategory_key NULLS FIRST,
           subcategory NULLS FIRST, subcategory_manager NULLS FIRST, target_market_segment NULLS FIRST,
           avg_unit_price NULLS FIRST) AS product_surrogate_key, *
FROM flat
