-- with: q_customers
SELECT row_number() OVER (ORDER BY business_key NULLS FIRST, field_name NULLS FIRST, field_value NULLS FIRST,
                          error_reason NULLS FIRST) AS quarantine_id,
       business_key AS customer_key, field_name, field_value, error_reason, TIMESTAMP '2025-01-31 00:00:00' AS load_date
FROM q_customers
