-- Row counts of each result of one scheduled run, each step reading what the earlier steps wrote.
WITH slices AS (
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
SELECT dt, corp, query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, page_offset, row_pos FROM ranked WHERE rn = 1
), flights AS (
WITH cand AS (
  SELECT flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2,
         arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date,
         0 AS src, CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END AS idn, CAST(NULL AS DATE) AS o_dt, 0 AS o_rank, CAST(NULL AS VARCHAR) AS o_corp,
         CAST(NULL AS TIMESTAMP) AS o_qd, CAST(NULL AS INTEGER) AS o_po, CAST(NULL AS INTEGER) AS o_rp
  FROM stored_flights
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), flight_no, corp, flight_type, regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), departure_airport_code_1,
         departure_airport_code_2, regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), arrival_airport_code_1, arrival_airport_code_2, link, query_date,
         1, CAST(NULL AS BIGINT), dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos
  FROM slices
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY src, idn NULLS FIRST, o_dt NULLS FIRST, o_rank,
                                 o_corp NULLS FIRST, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS rn
    FROM cand
  ) AS t
  WHERE rn = 1 AND flight_no IS NOT NULL AND corp IS NOT NULL AND flight_type IS NOT NULL
    AND departure_airport IS NOT NULL AND departure_airport_code_1 IS NOT NULL AND departure_airport_code_2 IS NOT NULL
    AND arrival_airport IS NOT NULL AND arrival_airport_code_1 IS NOT NULL AND arrival_airport_code_2 IS NOT NULL
    AND link IS NOT NULL AND query_date IS NOT NULL
), todo AS (
  SELECT *, row_number() OVER (ORDER BY src, idn NULLS FIRST, o_dt NULLS FIRST, o_rank, o_corp NULLS FIRST,
                               o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST, link) AS n
  FROM firsts WHERE flight_id IS NULL OR flight_id = ''
), start AS (
  SELECT coalesce(max(CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END), 0) AS s FROM stored_flights
)
SELECT flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date FROM firsts WHERE flight_id IS NOT NULL AND flight_id <> ''
UNION ALL
SELECT 'FLT_' || lpad(CAST(n + s AS VARCHAR), CAST(greatest(3, length(CAST(n + s AS VARCHAR))) AS INTEGER), '0'), flight_no, corp, flight_type, departure_airport, departure_airport_code_1,
       departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date
FROM todo, start
), airports AS (
WITH cand AS (
  SELECT airport, code_1, code_2, APT_id, 0 AS src, airport AS k1, code_1 AS k2, code_2 AS k3,
         CAST(NULL AS DATE) AS o_dt, 0 AS o_rank, CAST(NULL AS VARCHAR) AS o_corp, 0 AS role,
         CAST(NULL AS TIMESTAMP) AS o_qd, CAST(NULL AS INTEGER) AS o_po, CAST(NULL AS INTEGER) AS o_rp
  FROM stored_airports
  UNION ALL
  SELECT regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), departure_airport_code_1, departure_airport_code_2, CAST(NULL AS VARCHAR), 1,
         NULL, NULL, NULL, dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, 0, query_date, page_offset, row_pos
  FROM slices
  UNION ALL
  SELECT regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), arrival_airport_code_1, arrival_airport_code_2, CAST(NULL AS VARCHAR), 1,
         NULL, NULL, NULL, dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, 1, query_date, page_offset, row_pos
  FROM slices
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airport, code_1, code_2 ORDER BY src, k1 NULLS FIRST, k2 NULLS FIRST,
             k3 NULLS FIRST, o_dt NULLS FIRST, o_rank, o_corp NULLS FIRST, role, o_qd NULLS FIRST, o_po NULLS FIRST,
             o_rp NULLS FIRST) AS rn
    FROM cand
  ) AS t
  WHERE rn = 1 AND airport IS NOT NULL AND code_1 IS NOT NULL AND code_2 IS NOT NULL
), todo AS (
  SELECT *, row_number() OVER (ORDER BY src, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, o_dt NULLS FIRST, o_rank,
                               o_corp NULLS FIRST, role, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS n
  FROM firsts WHERE APT_id IS NULL OR APT_id = ''
), start AS (
  SELECT coalesce(max(CASE WHEN APT_id IS NOT NULL AND APT_id <> '' THEN TRY_CAST(regexp_extract(APT_id, '([0-9]+)', 1) AS BIGINT) END), 0) AS s FROM stored_airports
)
SELECT airport, code_1, code_2, APT_id FROM firsts WHERE APT_id IS NOT NULL AND APT_id <> ''
UNION ALL
SELECT airport, code_1, code_2, 'APT' || lpad(CAST(n + s AS VARCHAR), CAST(greatest(3, length(CAST(n + s AS VARCHAR))) AS INTEGER), '0') FROM todo, start
), routes AS (
WITH cand AS (
  SELECT departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, ARL_id, 0 AS src, departure_airport AS k0, departure_airport_code_1 AS k1, departure_airport_code_2 AS k2, arrival_airport AS k3, arrival_airport_code_1 AS k4, arrival_airport_code_2 AS k5,
         CAST(NULL AS DATE) AS o_dt, 0 AS o_rank, CAST(NULL AS VARCHAR) AS o_corp,
         CAST(NULL AS TIMESTAMP) AS o_qd, CAST(NULL AS INTEGER) AS o_po, CAST(NULL AS INTEGER) AS o_rp
  FROM stored_routes
  UNION ALL
  SELECT regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), departure_airport_code_1, departure_airport_code_2,
         regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), arrival_airport_code_1, arrival_airport_code_2, CAST(NULL AS VARCHAR), 1,
         NULL, NULL, NULL, NULL, NULL, NULL, dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos
  FROM slices
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2 ORDER BY src, k0 NULLS FIRST, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, k4 NULLS FIRST, k5 NULLS FIRST,
             o_dt NULLS FIRST, o_rank, o_corp NULLS FIRST, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS rn
    FROM cand
  ) AS t
  WHERE rn = 1 AND departure_airport IS NOT NULL AND departure_airport_code_1 IS NOT NULL AND departure_airport_code_2 IS NOT NULL AND arrival_airport IS NOT NULL AND arrival_airport_code_1 IS NOT NULL AND arrival_airport_code_2 IS NOT NULL
), todo AS (
  SELECT *, row_number() OVER (ORDER BY src, k0 NULLS FIRST, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, k4 NULLS FIRST, k5 NULLS FIRST, o_dt NULLS FIRST,
                               o_rank, o_corp NULLS FIRST, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS n
  FROM firsts WHERE ARL_id IS NULL OR ARL_id = ''
), start AS (
  SELECT coalesce(max(CASE WHEN ARL_id IS NOT NULL AND ARL_id <> '' THEN TRY_CAST(regexp_extract(ARL_id, '([0-9]+)', 1) AS BIGINT) END), 0) AS s FROM stored_routes
)
SELECT departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, ARL_id FROM firsts WHERE ARL_id IS NOT NULL AND ARL_id <> ''
UNION ALL
SELECT departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, 'ARL' || lpad(CAST(n + s AS VARCHAR), CAST(greatest(3, length(CAST(n + s AS VARCHAR))) AS INTEGER), '0') FROM todo, start
), details AS (
WITH due AS (
  SELECT link, dt, corp FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos) AS rn
    FROM slices WHERE link IS NOT NULL AND dt <= (SELECT max(dt) FROM slices)
  ) AS x WHERE rn = 1
), todo AS (
  SELECT * FROM due WHERE link NOT IN (SELECT link FROM flight_details WHERE link IS NOT NULL)
), pages AS (
  SELECT link, fetched_at, regexp_replace(html, '(?s)<script>.*?</script>', '', 'g') AS body FROM (SELECT * FROM detail_pages WHERE link IN (SELECT link FROM todo))
), raw AS (
  SELECT link, fetched_at,
         regexp_matches(body, 'class="([^"]*\s)?flightPageSummaryDepartureDay(\s[^"]*)?"') AS ready,
         CAST(len(list_filter(regexp_extract_all(body, '<div[^>]*>([^<]*)', 1),
                              lambda t: regexp_matches(t, '閘口|停机位|Gate|gate'))) > 0 AS INTEGER) AS gate_exist,
         CASE WHEN regexp_matches(body, '(?s)<div class="flightPageIdent"><h1>(.*?)</h1>') THEN regexp_extract(body, '(?s)<div class="flightPageIdent"><h1>(.*?)</h1>', 1) END AS ident,
         CASE WHEN regexp_matches(body, '(?s)<div class="flightPageSummaryOrigin"><span class="displayFlexElementContainer">(.*?)</span><span class="flightPageSummaryCity">(.*?)</span>') THEN regexp_extract(body, '(?s)<div class="flightPageSummaryOrigin"><span class="displayFlexElementContainer">(.*?)</span><span class="flightPageSummaryCity">(.*?)</span>', 1) END AS dep_code, CASE WHEN regexp_matches(body, '(?s)<div class="flightPageSummaryOrigin"><span class="displayFlexElementContainer">(.*?)</span><span class="flightPageSummaryCity">(.*?)</span>') THEN regexp_extract(body, '(?s)<div class="flightPageSummaryOrigin"><span class="displayFlexElementContainer">(.*?)</span><span class="flightPageSummaryCity">(.*?)</span>', 2) END AS dep_city,
         CASE WHEN regexp_matches(body, '(?s)<div class="flightPageSummaryDestination"><span class="displayFlexElementContainer">(.*?)</span><span class="destinationCity">(.*?)</span>') THEN regexp_extract(body, '(?s)<div class="flightPageSummaryDestination"><span class="displayFlexElementContainer">(.*?)</span><span class="destinationCity">(.*?)</span>', 1) END AS arr_code, CASE WHEN regexp_matches(body, '(?s)<div class="flightPageSummaryDestination"><span class="displayFlexElementContainer">(.*?)</span><span class="destinationCity">(.*?)</span>') THEN regexp_extract(body, '(?s)<div class="flightPageSummaryDestination"><span class="displayFlexElementContainer">(.*?)</span><span class="destinationCity">(.*?)</span>', 2) END AS arr_city,
         CASE WHEN regexp_matches(body, '(?s)<span class="flightPageSummaryDepartureDay">(.*?)</span>') THEN regexp_extract(body, '(?s)<span class="flightPageSummaryDepartureDay">(.*?)</span>', 1) END AS dep_day,
         CASE WHEN regexp_matches(body, '(?s)<span class="flightPageSummaryArrivalDay">(.*?)</span>') THEN regexp_extract(body, '(?s)<span class="flightPageSummaryArrivalDay">(.*?)</span>', 1) END AS arr_day,
         regexp_extract_all(body, '(?s)<div class="flightPageDataRow"><div class="flightPageDataLabel">(.*?)</div><div class="flightPageData">(.*?)</div></div>', 1) AS labels,
         regexp_extract_all(body, '(?s)<div class="flightPageDataRow"><div class="flightPageDataLabel">(.*?)</div><div class="flightPageData">(.*?)</div></div>', 2) AS vals,
         regexp_extract_all(body, '<div class="flightPageDataTimesChild">((?:<div class="flightPageDataActualTimeText">(?:[^<]|<span>[^<]*</span>)*</div>)?(?:<span>[^<]*</span>)*)</div>', 1) AS blocks
  FROM pages
), b AS (
  SELECT *, gate_exist = 1 AND len(blocks) >= 4 AS gated,
         list_transform(blocks, lambda x: regexp_extract_all(x, '<span>([^<]*)</span>', 1)) AS spans,
         list_transform(blocks, lambda x: CASE WHEN regexp_matches(x, '(?s)<div class="flightPageDataActualTimeText">(.*?)</div>') THEN regexp_extract(x, '(?s)<div class="flightPageDataActualTimeText">(.*?)</div>', 1) END) AS act,
         list_transform(blocks, lambda x: CASE WHEN regexp_matches(x, '(?s)<div class="flightPageDataActualTimeText"><span>([^<]*)</span>') THEN regexp_extract(x, '(?s)<div class="flightPageDataActualTimeText"><span>([^<]*)</span>', 1) END) AS act_span,
         list_filter(range(1, len(labels) + 1), lambda i: regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(labels[i], '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '距離') AS dist_idx
  FROM raw
), t AS (
  SELECT *,
         CASE WHEN gated THEN spans[1][1] END AS lg_e, CASE WHEN gated THEN act[1] END AS lg_a,
         CASE WHEN gated THEN spans[2][2] ELSE spans[1][2] END AS to_e,
         CASE WHEN gated THEN spans[2][1] ELSE spans[1][1] END AS to_a,
         CASE WHEN gated THEN spans[3][2] ELSE spans[2][2] END AS la_e,
         CASE WHEN gated THEN spans[3][1] ELSE spans[2][1] END AS la_a,
         CASE WHEN gated THEN spans[4][2] END AS ag_e, CASE WHEN gated THEN act_span[4] END AS ag_a
  FROM b
), first_ready AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY fetched_at) AS rn2 FROM t WHERE ready
  ) AS y WHERE rn2 = 1
), new AS (
  SELECT regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(ident, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS flight_no,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(vals[1], '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS flight_type,
         regexp_replace(split_part(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(vals[3], '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(10), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS flight_company,
         CASE WHEN len(dist_idx) > 0 THEN regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(vals[dist_idx[len(dist_idx)]], '(?s)<span>(.*?)</span>') THEN regexp_extract(vals[dist_idx[len(dist_idx)]], '(?s)<span>(.*?)</span>', 1) END, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), ',', ''), chr(9), ''), chr(10), ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS fly_distance,
         regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(dep_code, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS departure_airport_code, regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(dep_city, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS departure_city,
         regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(arr_code, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS arrival_airport_code, regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(arr_city, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS arrival_city,
         replace(replace(replace(replace(replace(replace(regexp_replace(dep_day, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS departure_date, replace(replace(replace(replace(replace(replace(regexp_replace(arr_day, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS arrival_date, CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(lg_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(lg_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS leave_gate_estimate, CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(lg_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(lg_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS leave_gate_actual,
         CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(to_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(to_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS departure_time_estimate, CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(to_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(to_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS departure_time_actual,
         CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(to_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(to_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[2] END AS departure_timezone,
         CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(la_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(la_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS landing_time_estimate, CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(la_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(la_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS landing_time_actual,
         CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(ag_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(ag_e, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS arrive_gate_estimate, CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(ag_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(ag_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[1] END AS arrive_gate_actual,
         CASE WHEN len(string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(la_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) = 2 THEN string_split(regexp_replace(split_part(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(la_a, '<[^>]*>', '', 'g'), '&#39;', ''''), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), chr(160), ' '), chr(10), ''), chr(9), ''), '(', 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')[2] END AS arrive_timezone, f.link, d.dt, d.corp
  FROM first_ready f JOIN todo d USING (link)
), stored AS (
  SELECT flight_no, flight_type, flight_company, fly_distance, departure_airport_code, departure_city, arrival_airport_code, arrival_city, departure_date, leave_gate_estimate, leave_gate_actual, departure_time_estimate, departure_time_actual, departure_timezone, arrival_date, landing_time_estimate, landing_time_actual, arrive_gate_estimate, arrive_gate_actual, arrive_timezone, link, dt, corp FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY flight_no NULLS FIRST, flight_type NULLS FIRST, flight_company NULLS FIRST, fly_distance NULLS FIRST, departure_airport_code NULLS FIRST, departure_city NULLS FIRST, arrival_airport_code NULLS FIRST, arrival_city NULLS FIRST, departure_date NULLS FIRST, leave_gate_estimate NULLS FIRST, leave_gate_actual NULLS FIRST, departure_time_estimate NULLS FIRST, departure_time_actual NULLS FIRST, departure_timezone NULLS FIRST, arrival_date NULLS FIRST, landing_time_estimate NULLS FIRST, landing_time_actual NULLS FIRST, arrive_gate_estimate NULLS FIRST, arrive_gate_actual NULLS FIRST, arrive_timezone NULLS FIRST, dt NULLS FIRST, corp NULLS FIRST) AS rn3 FROM flight_details
  ) AS z WHERE rn3 = 1
)
SELECT * FROM stored
UNION ALL
SELECT flight_no, flight_type, flight_company, fly_distance, departure_airport_code, departure_city, arrival_airport_code, arrival_city, departure_date, leave_gate_estimate, leave_gate_actual, departure_time_estimate, departure_time_actual, departure_timezone, arrival_date, landing_time_estimate, landing_time_actual, arrive_gate_estimate, arrive_gate_actual, arrive_timezone, link, dt, corp FROM new WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL
), details_utc AS (
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY flight_no NULLS FIRST, flight_type NULLS FIRST, flight_company NULLS FIRST, fly_distance NULLS FIRST, departure_airport_code NULLS FIRST, departure_city NULLS FIRST, arrival_airport_code NULLS FIRST, arrival_city NULLS FIRST, departure_date NULLS FIRST, leave_gate_estimate NULLS FIRST, leave_gate_actual NULLS FIRST, departure_time_estimate NULLS FIRST, departure_time_actual NULLS FIRST, departure_timezone NULLS FIRST, arrival_date NULLS FIRST, landing_time_estimate NULLS FIRST, landing_time_actual NULLS FIRST, arrive_gate_estimate NULLS FIRST, arrive_gate_actual NULLS FIRST, arrive_timezone NULLS FIRST, dt NULLS FIRST, corp NULLS FIRST) AS rn FROM (SELECT * FROM details WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL)
  ) AS t WHERE rn = 1
), o AS (
  SELECT *, coalesce(
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = departure_timezone AND z.airport_code = departure_airport_code),
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = departure_timezone AND z.airport_code IS NULL),
    CASE WHEN regexp_full_match(departure_timezone, '[+-][0-9]{2}([0-9]{2})?')
         THEN (CASE WHEN substr(departure_timezone, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(departure_timezone, 2, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(nullif(substr(departure_timezone, 4, 2), '') AS INTEGER), 0))
    END) AS dep_off,
            coalesce(
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = arrive_timezone AND z.airport_code = arrival_airport_code),
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = arrive_timezone AND z.airport_code IS NULL),
    CASE WHEN regexp_full_match(arrive_timezone, '[+-][0-9]{2}([0-9]{2})?')
         THEN (CASE WHEN substr(arrive_timezone, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(arrive_timezone, 2, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(nullif(substr(arrive_timezone, 4, 2), '') AS INTEGER), 0))
    END) AS arr_off
  FROM one
)
SELECT flight_no, flight_type, flight_company, fly_distance, departure_airport_code, departure_city,
       arrival_airport_code, arrival_city, leave_gate_estimate, leave_gate_actual, arrive_gate_estimate,
       arrive_gate_actual, link,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL AND (dep_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) - (dep_off) AS BIGINT)) END AS departure_time_actual_utc,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (dep_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) - (dep_off) AS BIGINT)) END AS departure_time_estimate_utc,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL AND (arr_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) - (arr_off) AS BIGINT)) END AS arrive_time_actual_utc,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (arr_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) - (arr_off) AS BIGINT)) END AS arrive_time_estimate_utc
FROM o
), carrier_report AS (
WITH firsts AS (
  SELECT link, corp FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn FROM slices WHERE link IS NOT NULL
  ) AS t WHERE rn = 1
), finished AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY flight_no NULLS FIRST, departure_airport_code NULLS FIRST, arrival_airport_code NULLS FIRST, leave_gate_estimate NULLS FIRST, leave_gate_actual NULLS FIRST, departure_time_estimate NULLS FIRST, departure_time_actual NULLS FIRST, landing_time_estimate NULLS FIRST, landing_time_actual NULLS FIRST, arrive_gate_estimate NULLS FIRST, arrive_gate_actual NULLS FIRST) AS rn FROM (SELECT * FROM details WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL)
  ) AS t WHERE rn = 1
), joined AS (
  SELECT f.* EXCLUDE (corp, rn), s.corp FROM finished f JOIN firsts s USING (link)
), d AS (
  SELECT link, corp,
         CAST(coalesce(CASE WHEN (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END,
                       CASE WHEN (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END) AS INTEGER) AS arrival_delay_min
  FROM joined
), delays AS (
  SELECT *, arrival_delay_min >= 15 AS delayed FROM d
)
SELECT corp, CAST(count(*) AS BIGINT) AS flights, CAST(count(*) FILTER (WHERE delayed) AS BIGINT) AS delayed_flights,
       count(*) FILTER (WHERE delayed) / count(*) AS delay_rate, CAST(avg(arrival_delay_min) AS DOUBLE) AS avg_arrival_delay_min
FROM delays WHERE arrival_delay_min IS NOT NULL
GROUP BY ROLLUP (corp)
)
SELECT 'slices' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM slices
UNION ALL SELECT 'flights', CAST(count(*) AS BIGINT) FROM flights
UNION ALL SELECT 'airports', CAST(count(*) AS BIGINT) FROM airports
UNION ALL SELECT 'routes', CAST(count(*) AS BIGINT) FROM routes
UNION ALL SELECT 'details', CAST(count(*) AS BIGINT) FROM details
UNION ALL SELECT 'details_utc', CAST(count(*) AS BIGINT) FROM details_utc
UNION ALL SELECT 'carrier_report', CAST(count(*) AS BIGINT) FROM carrier_report
