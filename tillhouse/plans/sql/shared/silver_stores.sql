-- with: bronze_stores
SELECT store_key,
       CASE WHEN lower(country) LIKE '%can%' THEN 'Canada' WHEN lower(country) LIKE '%itl%' THEN 'Italy'
            WHEN lower(country) LIKE '%united kingdom%' OR lower(country) LIKE '%uk%' THEN 'United Kingdom'
            WHEN lower(country) LIKE '%united states%' OR lower(country) LIKE '%us%' THEN 'United States'
            ELSE country END AS country,
       translate(state, 'éü', '  ') AS state,
       CASE store_key WHEN 13 THEN 500 WHEN 59 THEN 700 ELSE square_meters END AS square_meters,
       CASE WHEN store_key = 19 THEN DATE '2010-09-01' ELSE open_date END AS open_date,
       TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date
FROM bronze_stores
