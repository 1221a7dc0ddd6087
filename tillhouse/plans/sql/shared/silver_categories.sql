-- with: bronze_categories
-- Valid rows; every row with the key's greatest created time; trimmed names, blanked symbols, flags.
WITH valid AS (
    SELECT * FROM bronze_categories
    WHERE category_name IS NOT NULL AND category_type IS NOT NULL AND category_manager IS NOT NULL
      AND NOT regexp_matches(category_manager, '[0-9]')
), newest AS (
    SELECT v.* FROM valid v
    JOIN (SELECT category_key, max(created_date) AS mx FROM valid GROUP BY category_key) m
      ON v.category_key IS NOT DISTINCT FROM m.category_key AND v.created_date IS NOT DISTINCT FROM m.mx
)
SELECT category_key, trim(category_name, ' ') AS category_name, translate(category_manager, '@=-', '   ') AS category_manager,
       category_type,
       CASE WHEN lower(is_seasonal) LIKE '%n%' THEN 'No' WHEN lower(is_seasonal) LIKE '%y%' THEN 'Yes' ELSE 'N/A' END AS is_seasonal,
       launch_year,
       CASE WHEN lower(category_status) LIKE '%active%' OR lower(category_status) LIKE '%yes%' THEN 'Active'
            WHEN lower(category_status) LIKE '%no%' THEN 'Inactive' ELSE 'N/A' END AS category_status,
       created_date, updated_date, TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date
FROM newest
