-- First stored sighting of each link in crawl order; null links form one key.
SELECT query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, corp, dt, page_offset, row_pos, sync
FROM (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn
  FROM poll_rows
) AS t
WHERE rn = 1
