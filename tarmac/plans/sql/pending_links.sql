-- Due links without a stored detail row, with their first due sighting and due-row count.
WITH due AS (
  SELECT * FROM poll_rows
  WHERE sync = 0 AND query_date <= TIMESTAMP '2025-11-02 00:00:00' - INTERVAL 48 HOUR
    AND link IS NOT NULL
    AND link NOT IN (SELECT link FROM flight_details WHERE link IS NOT NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY link) AS due_rows
  FROM due
)
SELECT link, corp, dt, query_date, CAST(due_rows AS BIGINT) AS due_rows
FROM ranked WHERE rn = 1
