-- with: bronze_customers, q_products
-- Run 1 (2025-01-31) records distinct findings; run 2 (2025-02-01) adds only findings not yet recorded.
WITH c1 AS (
    SELECT DISTINCT customer_key AS business_key, 'Birthday' AS field_name, strftime(birthday, '%Y-%m-%d') AS field_value,
           CASE WHEN birthday < DATE '1920-01-01' THEN 'Birthday before 1900' ELSE 'Birthday in future' END AS error_reason
    FROM bronze_customers WHERE birthday < DATE '1920-01-01' OR birthday > DATE '2025-01-31'
), c2 AS (
    SELECT DISTINCT customer_key AS business_key, 'Birthday' AS field_name, strftime(birthday, '%Y-%m-%d') AS field_value,
           CASE WHEN birthday < DATE '1920-01-01' THEN 'Birthday before 1900' ELSE 'Birthday in future' END AS error_reason
    FROM bronze_customers WHERE birthday < DATE '1920-01-01' OR birthday > DATE '2025-02-01'
), c2_new AS (SELECT * FROM c2 EXCEPT SELECT * FROM c1),
p1 AS (SELECT DISTINCT * FROM q_products),
ids AS (
    SELECT 'Customers' AS entity, row_number() OVER (ORDER BY business_key NULLS FIRST, field_name NULLS FIRST,
               field_value NULLS FIRST, error_reason NULLS FIRST) AS quarantine_id, *, TIMESTAMP '2025-01-31 00:00:00' AS load_date
    FROM c1
    UNION ALL
    SELECT 'Customers', (SELECT count(*) FROM c1) + row_number() OVER (ORDER BY business_key NULLS FIRST,
               field_name NULLS FIRST, field_value NULLS FIRST, error_reason NULLS FIRST), *, TIMESTAMP '2025-02-01 00:00:00'
    FROM c2_new
    UNION ALL
    SELECT 'Products', row_number() OVER (ORDER BY business_key NULLS FIRST, field_name NULLS FIRST,
               field_value NULLS FIRST, error_reason NULLS FIRST), *, TIMESTAMP '2025-01-31 00:00:00'
    FROM p1
)
SELECT entity, quarantine_id, business_key, field_name, field_value, error_reason, load_date FROM ids
