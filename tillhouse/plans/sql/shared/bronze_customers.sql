-- Bronze customer history: base rows, open versions of changed keys closed on the key's
-- first change date, and one version per change line ending at the key's next change.
WITH lines AS (
    SELECT *, CAST(landed_at AS DATE) AS eff,
           lead(CAST(landed_at AS DATE)) OVER (PARTITION BY customer_key
                                               ORDER BY landed_at, change_file, line_number) AS next_eff,
           CASE WHEN regexp_full_match(birthday, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN CAST(try_strptime(birthday, '%m/%d/%Y') AS DATE)
                WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) END AS birthday_date
    FROM crm_customer_changes
), firsts AS (
    SELECT customer_key, min(CAST(landed_at AS DATE)) AS first_eff FROM crm_customer_changes GROUP BY customer_key
)
SELECT c.customer_key, c.gender, c.name, c.city, c.state_code, c.state, c.zip_code, c.country, c.continent,
       c.birthday, c.start_date,
       CASE WHEN c.is_active = 1 AND f.first_eff IS NOT NULL THEN f.first_eff ELSE c.end_date END AS end_date,
       CASE WHEN c.is_active = 1 AND f.first_eff IS NOT NULL THEN 0 ELSE c.is_active END AS is_active
FROM crm_customers c LEFT JOIN firsts f USING (customer_key)
UNION ALL
SELECT customer_key, gender, name, city, state_code, state, zip_code, country, continent, birthday_date,
       eff, next_eff, CASE WHEN next_eff IS NULL THEN 1 ELSE 0 END
FROM lines
