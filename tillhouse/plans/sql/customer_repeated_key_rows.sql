-- with: bronze_customers
SELECT customer_key, gender, name, city, state_code, state, zip_code, country, continent, birthday, start_date,
       end_date, is_active
FROM (SELECT *, count(*) OVER (PARTITION BY customer_key) AS n FROM bronze_customers) WHERE n > 1
