-- with: bronze_customers
WITH valid AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY start_date DESC, is_active DESC,
        gender NULLS FIRST, name NULLS FIRST, city NULLS FIRST, state_code NULLS FIRST, state NULLS FIRST,
        zip_code NULLS FIRST, country NULLS FIRST, continent NULLS FIRST, birthday NULLS FIRST,
        end_date NULLS FIRST) AS rn
    FROM bronze_customers
    WHERE start_date <= DATE '2020-06-30' AND (end_date IS NULL OR DATE '2020-06-30' < end_date)
)
SELECT customer_key, gender, name, city, state_code, state, zip_code, country, continent, birthday, start_date,
       end_date, is_active
FROM valid WHERE rn = 1
