-- with: silver_customers
SELECT row_number() OVER (ORDER BY customer_key NULLS FIRST, start_date NULLS FIRST, is_active NULLS FIRST,
           gender NULLS FIRST, name NULLS FIRST, city NULLS FIRST, state_code NULLS FIRST, state NULLS FIRST,
           zip_code NULLS FIRST, country NULLS FIRST, continent NULLS FIRST, birthday NULLS FIRST,
           end_date NULLS FIRST) AS customer_surrogate_key,
       customer_key, gender AS customer_gender, name AS customer_name, city AS customer_city,
       state_code AS customer_statecode, state AS customer_state, zip_code AS customer_zipcode,
       country AS customer_country, continent AS customer_continent, birthday AS customer_birthday,
       start_date AS customer_startdate, end_date AS customer_enddate, is_active AS customer_isactive
FROM silver_customers
