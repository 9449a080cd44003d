-- Per day and carrier: crawls, silent hours, and listed links with fetched, stored and finished details.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM poll_rows
), corps AS (
  SELECT unnest(['EVA', 'CAL', 'SJX', 'TTW']) AS corp UNION SELECT corp FROM poll_rows
), crawls AS (
  SELECT corp, CAST(query_date AS DATE) AS dt, count(DISTINCT query_date) AS crawls, count(DISTINCT hour(query_date)) AS hours
  FROM poll_rows GROUP BY ALL
), links AS (
  SELECT dt, corp, count(*) AS links,
         count(*) FILTER (link IN (SELECT link FROM detail_pages)) AS fetched,
         count(*) FILTER (link IN (SELECT link FROM flight_details)) AS detailed,
         count(*) FILTER (link IN (SELECT link FROM flight_details
                                   WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL)) AS finished
  FROM (SELECT DISTINCT dt, corp, link FROM poll_rows WHERE link IS NOT NULL) GROUP BY dt, corp
)
SELECT dt, corp, coalesce(crawls, 0) AS crawls, 24 - coalesce(hours, 0) AS silent_hours, coalesce(links, 0) AS links,
       coalesce(fetched, 0) AS fetched, coalesce(detailed, 0) AS detailed, coalesce(finished, 0) AS finished
FROM days CROSS JOIN corps LEFT JOIN crawls USING (dt, corp) LEFT JOIN links USING (dt, corp)
