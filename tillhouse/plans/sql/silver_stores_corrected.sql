-- with: bronze_stores
SELECT store_key,
       CASE WHEN lower(trim(country, ' ')) IN ('can', 'canada') THEN 'Canada'
            WHEN lower(trim(country, ' ')) IN ('itl', 'italy') THEN 'Italy'
            WHEN lower(trim(country, ' ')) IN ('uk', 'united kingdom') THEN 'United Kingdom'
            WHEN lower(trim(country, ' ')) IN ('us', 'usa', 'united states') THEN 'United States'
            ELSE country END AS country,
       strip_accents(state) AS state,
       CASE store_key WHEN 13 THEN 500 WHEN 59 THEN 700 ELSE square_meters END AS square_meters,
       CASE WHEN store_key = 19 THEN DATE '2010-09-01' ELSE open_date END AS open_date,
       TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date
FROM bronze_stores
