-- Stored master rows plus the first incoming row of each link the master lacks.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn FROM poll_rows
  ) AS t WHERE rn = 1
)
SELECT flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date FROM stored_flights
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1,
       departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored_flights s WHERE s.link IS NOT DISTINCT FROM f.link)
