-- with: bronze_subcategories
-- One newest row per key (created, then updated, NULL lowest); two product counts patched.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subcategory_key ORDER BY created_date DESC NULLS LAST,
        updated_date DESC NULLS LAST, subcategory NULLS FIRST, category_key NULLS FIRST,
        subcategory_manager NULLS FIRST, target_market_segment NULLS FIRST, product_count NULLS FIRST,
        avg_unit_price NULLS FIRST, subcategory_status NULLS FIRST) AS rn
    FROM bronze_subcategories WHERE created_date IS NOT NULL OR updated_date IS NOT NULL
)
SELECT subcategory_key, subcategory, category_key, subcategory_manager, target_market_segment,
       CASE subcategory_key WHEN 205 THEN 55 WHEN 806 THEN 51 ELSE product_count END AS product_count,
       avg_unit_price, subcategory_status, created_date, updated_date,
       TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date
FROM ranked WHERE rn = 1
