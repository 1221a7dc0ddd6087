-- with: bronze_sales
WITH keyed AS (
    SELECT *, CASE WHEN order_number IS NOT NULL AND line_item IS NOT NULL
                   THEN format('{:07d}_{:03d}', order_number, line_item) END AS row_key
    FROM pos_sales_extract
), appended AS (SELECT extract_file, count(*) AS n FROM bronze_sales GROUP BY 1),
kept AS (SELECT DISTINCT row_key FROM bronze_sales WHERE row_key IS NOT NULL),
file_keys AS (SELECT extract_file, row_key, count(*) AS in_file FROM keyed WHERE row_key IS NOT NULL GROUP BY 1, 2),
app_keys AS (SELECT extract_file, row_key, count(*) AS kept_n FROM bronze_sales WHERE row_key IS NOT NULL GROUP BY 1, 2),
lost AS (
    SELECT f.extract_file, count(*) AS lost_keys
    FROM file_keys f LEFT JOIN app_keys a USING (extract_file, row_key)
    WHERE f.in_file > coalesce(a.kept_n, 0) AND f.row_key NOT IN (SELECT row_key FROM kept)
    GROUP BY 1
)
SELECT k.extract_file, min(k.landed_at) AS landed_at, count(*) AS rows_in_file, coalesce(any_value(a.n), 0) AS rows_appended,
       count(*) - coalesce(any_value(a.n), 0) AS rows_skipped, coalesce(any_value(l.lost_keys), 0) AS lost_keys,
       count(*) FILTER (WHERE CAST(k.landed_at AS DATE) - k.order_date > 1) AS late_lines
FROM keyed k LEFT JOIN appended a USING (extract_file) LEFT JOIN lost l USING (extract_file)
GROUP BY k.extract_file
