WITH m AS (
    SELECT product_key, 'unit_cost_usd' AS column_name, unit_cost_usd AS raw_value FROM erp_products WHERE unit_cost_usd IS NOT NULL
    UNION ALL SELECT product_key, 'unit_price_usd', unit_price_usd FROM erp_products WHERE unit_price_usd IS NOT NULL
), f AS (
    SELECT *, raw_value LIKE '%(%' OR raw_value LIKE '%)%' AS has_parenthesis,
           trim(raw_value, ' ') = '0.0' AS is_zero_text, raw_value LIKE '%,%' AS has_comma,
           regexp_matches(raw_value, '[^0-9.,$() -]') AS has_stray,
           NOT regexp_full_match(trim(replace(replace(raw_value, '$', ''), ',', ''), ' '), '-?[0-9]{1,8}(\.[0-9]+)?') AS unparseable
    FROM m
)
SELECT * FROM f WHERE has_parenthesis OR is_zero_text OR has_comma OR has_stray OR unparseable
