SELECT customer_key, count(*) AS versions, count(*) FILTER (WHERE is_active = 1) AS active_versions,
       count(*) - count(DISTINCT (customer_key, gender, name, city, state_code, state, zip_code, country, continent,
                                  birthday, start_date, end_date, is_active)) AS repeated_rows
FROM crm_customers GROUP BY customer_key HAVING count(*) > 1
