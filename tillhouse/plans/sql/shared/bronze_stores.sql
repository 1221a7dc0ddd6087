-- Bronze stores: open date from M/D/YYYY or M/D/YY (00-49 -> 20xx, 50-99 -> 19xx).
WITH parsed AS (
    SELECT store_key, country, state, square_meters,
           CASE WHEN regexp_full_match(open_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN CAST(try_strptime(open_date, '%m/%d/%Y') AS DATE)
                WHEN regexp_full_match(open_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                     THEN CAST(try_strptime(open_date, '%m/%d/%y') AS DATE) END AS d
    FROM pos_stores
)
SELECT store_key, country, state, square_meters,
       CASE WHEN year(d) >= 2050 THEN CAST(d - INTERVAL 100 YEAR AS DATE) ELSE d END AS open_date
FROM parsed
