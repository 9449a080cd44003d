-- Stored details (one row per link) plus new finished flights from the earliest ready page of each due link.
WITH due AS (
  SELECT link, dt, corp FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos) AS rn
    FROM poll_rows WHERE link IS NOT NULL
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
