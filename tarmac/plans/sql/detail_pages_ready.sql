-- Each stored detail page and whether its departure-day element is present.
SELECT link, fetched_at,
       regexp_matches(html, 'class="([^"]*\s)?flightPageSummaryDepartureDay(\s[^"]*)?"') AS ready
FROM detail_pages
