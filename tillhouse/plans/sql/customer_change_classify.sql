SELECT change_file, line_number, customer_key,
       CASE WHEN customer_key IN (SELECT customer_key FROM crm_customers WHERE customer_key IS NOT NULL)
              OR row_number() OVER (PARTITION BY customer_key ORDER BY landed_at, change_file, line_number) > 1
            THEN 'existing' ELSE 'new' END AS kind
FROM crm_customer_changes
