-- Stored polls merged with the extracted rows: first row per (dt, corp, link), stored rows first.
WITH valid AS (
  SELECT p.* FROM (SELECT DISTINCT corp, query_date, page_offset, html FROM listing_pages) AS p
  JOIN (
    SELECT corp, query_date, min(page_offset) FILTER (WHERE position('<i>Sorry. No matching flights found; try again later.</i>' IN html) > 0) AS first_empty
    FROM (SELECT DISTINCT corp, query_date, page_offset, html FROM listing_pages) AS q GROUP BY corp, query_date
  ) AS c USING (corp, query_date)
  WHERE c.first_empty IS NULL OR p.page_offset < c.first_empty
), trs AS (
  SELECT corp, query_date, page_offset,
         regexp_extract_all(regexp_extract(html, '(?s)<table class="prettyTable fullWidth">(.*?)</table>', 1),
                            '(?s)<tr[^>]*>(.*?)</tr>', 1)[3:] AS rows
  FROM valid
), r AS (
  SELECT corp, query_date, page_offset, unnest(rows) AS tr, unnest(range(len(rows))) AS row_pos FROM trs
), c AS (
  SELECT corp, query_date, page_offset, CAST(row_pos AS INTEGER) AS row_pos,
         regexp_extract_all(tr, '(?s)<td[^>]*>(.*?)</td>', 1) AS tds
  FROM r
), f AS (
  SELECT corp, query_date, page_offset, row_pos,
         regexp_matches(tds[1], '^<span><a href="[^"]*">') AS has_link,
         regexp_extract(tds[1], '^<span><a href="([^"]*)">(.*?)</a></span>', 1) AS href,
         regexp_extract(tds[1], '^<span><a href="([^"]*)">(.*?)</a></span>', 2) AS ident,
         regexp_extract(tds[2], '^<span><a[^>]*>(.*?)</a></span>', 1) AS ftype,
         regexp_extract_all(tds[3], '<span dir="ltr">(.*?)</span>', 1) AS dep,
         regexp_extract_all(tds[4], '<span dir="ltr">(.*?)</span>', 1) AS arr
  FROM c
), rows AS (
  SELECT corp, query_date, page_offset, row_pos,
         replace(replace(replace(replace(replace(replace(ident, '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS flight_no,
         nullif(replace(replace(replace(replace(replace(replace(ftype, '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '') AS flight_type,
         replace(replace(replace(replace(replace(replace(dep[1], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS departure_airport,
         CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 1 THEN replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', '') WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 2 THEN regexp_replace(string_split(replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS departure_airport_code_1,
         CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 1 THEN replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', '') WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 2 THEN regexp_replace(string_split(replace(replace(replace(replace(replace(replace(replace(replace(dep[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS departure_airport_code_2,
         replace(replace(replace(replace(replace(replace(arr[1], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS arrival_airport,
         CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 1 THEN replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', '') WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 2 THEN regexp_replace(string_split(replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS arrival_airport_code_1,
         CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 1 THEN replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', '') WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')) = 2 THEN regexp_replace(string_split(replace(replace(replace(replace(replace(replace(replace(replace(arr[2], '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '(', ''), ')', ''), '/')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS arrival_airport_code_2,
         'https://flights.example.net' || replace(replace(replace(replace(replace(replace(href, '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS link
  FROM f WHERE has_link
), cand AS (
  SELECT dt, corp, query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, page_offset, row_pos, 0 AS src FROM poll_rows
  UNION ALL
  SELECT CAST(date_trunc('second', query_date) AS DATE), corp, date_trunc('second', query_date), flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link,
         page_offset, row_pos, 1
  FROM rows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, corp, link
                               ORDER BY src, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn
  FROM cand
)
SELECT dt, corp, query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link FROM ranked WHERE rn = 1
