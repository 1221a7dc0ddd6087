-- with: bronze_stores
SELECT 'crm_customers' AS table_name, customer_key AS key_value, strftime(birthday, '%Y-%m-%d') AS value
FROM crm_customers WHERE year(birthday) < 1925 OR year(birthday) > 2020
UNION ALL
SELECT 'pos_stores', s.store_key, s.open_date FROM pos_stores s JOIN bronze_stores b USING (store_key)
WHERE b.open_date IS NULL OR year(b.open_date) < 1990 OR year(b.open_date) > 2020
