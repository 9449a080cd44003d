-- Each crawl's pages before its first empty page, each page once.
WITH p AS (
  SELECT DISTINCT corp, query_date, page_offset, html FROM listing_pages
), cut AS (
  SELECT corp, query_date,
         min(page_offset) FILTER (WHERE position('<i>Sorry. No matching flights found; try again later.</i>' IN html) > 0) AS first_empty
  FROM p GROUP BY corp, query_date
)
SELECT p.corp, p.query_date, p.page_offset, p.html
FROM p JOIN cut USING (corp, query_date)
WHERE first_empty IS NULL OR p.page_offset < first_empty
