SELECT customer_key, zip_code, country, count(*) AS rows FROM crm_customers WHERE zip_code LIKE '%-%' GROUP BY 1, 2, 3
