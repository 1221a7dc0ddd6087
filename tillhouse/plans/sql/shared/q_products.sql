SELECT product_key AS business_key, 'UnitCostUSD' AS field_name, unit_cost_usd AS field_value,
       CASE WHEN unit_cost_usd LIKE '%(%' THEN 'Negative Price has been identified'
            WHEN unit_cost_usd IS NULL THEN 'NULL value for the Price has been identified' ELSE 'Unknown Error' END AS error_reason
FROM erp_products
WHERE unit_cost_usd IS NULL
   OR NOT regexp_full_match(trim(replace(replace(unit_cost_usd, '$', ''), ',', ''), ' '), '-?[0-9]{1,8}(\.[0-9]+)?')
