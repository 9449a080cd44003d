-- Departure (role 0) and arrival (role 1) of every distinct sighting.
WITH s AS (SELECT DISTINCT * FROM poll_rows)
SELECT corp, query_date, page_offset, row_pos, 0 AS role,
       departure_airport AS airport, departure_airport_code_1 AS code_1, departure_airport_code_2 AS code_2
FROM s
UNION ALL
SELECT corp, query_date, page_offset, row_pos, 1 AS role,
       arrival_airport AS airport, arrival_airport_code_1 AS code_1, arrival_airport_code_2 AS code_2
FROM s
