-- with: q_customers, q_products
SELECT 'Customers' AS entity, row_number() OVER (ORDER BY business_key NULLS FIRST, field_name NULLS FIRST,
           field_value NULLS FIRST, error_reason NULLS FIRST) AS quarantine_id,
       business_key, field_name, field_value, error_reason, TIMESTAMP '2025-01-31 00:00:00' AS load_date
FROM q_customers
UNION ALL
SELECT 'Products', row_number() OVER (ORDER BY business_key NULLS FIRST, field_name NULLS FIRST,
           field_value NULLS FIRST, error_reason NULLS FIRST),
       business_key, field_name, field_value, error_reason, TIMESTAMP '2025-01-31 00:00:00'
FROM q_products
