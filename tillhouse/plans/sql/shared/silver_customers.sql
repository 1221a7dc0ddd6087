-- with: bronze_customers
-- Plausible birthdays; gender by first letter; state code forced from the raw state; folded text.
SELECT customer_key,
       CASE WHEN lower(gender) LIKE 'm%' THEN 'Male' WHEN lower(gender) LIKE 'f%' THEN 'Female' ELSE 'N/A' END AS gender,
       replace(replace(strip_accents(substr(name, 1, 100)), '''', ''), '-', ' ') AS name,
       replace(replace(strip_accents(substr(city, 1, 100)), '''', ''), '-', ' ') AS city,
       CASE lower(rtrim(state)) WHEN 'northern territory' THEN 'NT' WHEN 'south australia' THEN 'SA'
            WHEN 'victoria' THEN 'VIC' WHEN 'western australia' THEN 'WA' ELSE state_code END AS state_code,
       replace(replace(strip_accents(substr(state, 1, 100)), '''', ''), '-', ' ') AS state,
       zip_code, country, continent, birthday, start_date, end_date, is_active,
       TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date
FROM bronze_customers
WHERE birthday BETWEEN DATE '1920-01-01' AND DATE '2025-01-31'
