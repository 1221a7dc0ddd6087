-- Text records of the currency table on the latest status-200 page; ragged rows left out.
WITH latest AS (
    SELECT html FROM fin_currency_pages WHERE status = 200 ORDER BY fetched_at DESC, url LIMIT 1
), tbl AS (
    SELECT regexp_extract(html, '(?is)<table\b[^>]*\bclass\s*=\s*["'']ui celled striped inverted grey table["''][^>]*>(.*?)</table>', 1) AS t
    FROM latest
), parts AS (
    SELECT list_transform(regexp_extract_all(t, '(?is)<th\b[^>]*>(.*?)</th>', 1), lambda x: trim(x, ' ')) AS heads,
           regexp_extract_all(coalesce(nullif(regexp_extract(t, '(?is)<tbody\b[^>]*>(.*)</tbody>', 1), ''), t),
                              '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
    FROM tbl
), rows AS (
    SELECT heads, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells
    FROM parts, unnest(trs) AS u(tr)
), clean AS (
    SELECT heads, list_transform(cells, lambda c: replace(replace(replace(replace(replace(replace(
               regexp_replace(c, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
               '&nbsp;', chr(160)), '&amp;', '&')) AS cells
    FROM rows WHERE len(cells) > 0 AND len(cells) = len(heads)
)
SELECT cells[list_position(heads, 'Currency Key')] AS currency_key,
       cells[list_position(heads, 'Country')] AS country,
       cells[list_position(heads, 'Currency Name')] AS currency_name,
       cells[list_position(heads, 'ISO Code')] AS iso_code,
       cells[list_position(heads, 'Currency Symbol')] AS currency_symbol,
       cells[list_position(heads, 'Active Status')] AS active_status,
       cells[list_position(heads, 'Decimal Digits')] AS decimal_digits
FROM clean
