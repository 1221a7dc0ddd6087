-- with: bronze_customers
SELECT customer_key AS business_key, 'Birthday' AS field_name, strftime(birthday, '%Y-%m-%d') AS field_value,
       CASE WHEN birthday < DATE '1920-01-01' THEN 'Birthday before 1900' ELSE 'Birthday in future' END AS error_reason
FROM bronze_customers WHERE birthday < DATE '1920-01-01' OR birthday > DATE '2025-01-31'
