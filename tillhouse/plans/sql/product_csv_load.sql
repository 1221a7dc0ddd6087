-- Products that fit the bronze columns: keys within int range, text within its length limit.
SELECT CAST(product_key AS INTEGER) AS product_key, product_name, brand, color, unit_cost_usd, unit_price_usd,
       CAST(subcategory_key AS INTEGER) AS subcategory_key, CAST(category_key AS INTEGER) AS category_key
FROM erp_products
WHERE coalesce(product_key BETWEEN -2147483648 AND 2147483647, true)
  AND coalesce(subcategory_key BETWEEN -2147483648 AND 2147483647, true)
  AND coalesce(category_key BETWEEN -2147483648 AND 2147483647, true)
  AND coalesce(length(product_name) <= 155, true) AND coalesce(length(brand) <= 80, true)
  AND coalesce(length(color) <= 50, true) AND coalesce(length(unit_cost_usd) <= 15, true)
  AND coalesce(length(unit_price_usd) <= 15, true)
