-- Rows and distinct links of each daily slice after folding every poll.
SELECT dt, corp, CAST(count(*) AS BIGINT) AS slice_rows, CAST(count(DISTINCT link) AS BIGINT) AS links
FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, corp, link
                                 ORDER BY query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn
    FROM poll_rows
  ) AS t WHERE rn = 1) AS s
GROUP BY dt, corp
