-- with: silver_stores
SELECT row_number() OVER (ORDER BY store_key NULLS FIRST, country NULLS FIRST, state NULLS FIRST,
           square_meters NULLS FIRST, open_date NULLS FIRST) AS store_surrogate_key,
       store_key, country AS store_country, state AS store_state,
       CASE WHEN lower(rtrim(state)) = 'online' THEN 0 ELSE square_meters END AS square_meters,
       open_date AS store_opendate
FROM silver_stores
