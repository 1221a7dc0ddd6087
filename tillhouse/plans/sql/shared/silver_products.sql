-- Products whose cost and price both parse as money; grey spellings unified.
WITH cleaned AS (
    SELECT *, trim(replace(replace(unit_cost_usd, '$', ''), ',', ''), ' ') AS c,
              trim(replace(replace(unit_price_usd, '$', ''), ',', ''), ' ') AS p
    FROM erp_products
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(c, '-?[0-9]{1,8}(\.[0-9]+)?') THEN TRY_CAST(c AS DECIMAL(10,2)) END AS cost,
              CASE WHEN regexp_full_match(p, '-?[0-9]{1,8}(\.[0-9]+)?') THEN TRY_CAST(p AS DECIMAL(10,2)) END AS price
    FROM cleaned
)
SELECT product_key, product_name, brand,
       CASE WHEN lower(rtrim(color)) = 'grey' THEN 'Gray' ELSE color END AS color,
       cost AS unit_cost_usd, price AS unit_price_usd, subcategory_key, category_key,
       TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date
FROM parsed WHERE cost IS NOT NULL AND price IS NOT NULL
