-- Whether some div of each stored detail page mentions a gate.
WITH pages AS (
  SELECT link, fetched_at, regexp_replace(html, '(?s)<script>.*?</script>', '', 'g') AS body FROM detail_pages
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
)
SELECT link, fetched_at, gate_exist FROM t
