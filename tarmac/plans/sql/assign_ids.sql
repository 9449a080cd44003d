-- Every distinct sighted link numbered FLT_001... in crawl order.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn FROM poll_rows
  ) AS t WHERE rn = 1
)
SELECT link, 'FLT_' || lpad(CAST(n AS VARCHAR), CAST(greatest(3, length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS flight_id
FROM (SELECT link, row_number() OVER (ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS n FROM firsts) AS t
