-- Sightings with no null among the business columns.
SELECT query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, corp, dt, page_offset, row_pos, sync
FROM poll_rows
WHERE query_date IS NOT NULL AND flight_no IS NOT NULL AND flight_type IS NOT NULL
  AND departure_airport IS NOT NULL AND departure_airport_code_1 IS NOT NULL AND departure_airport_code_2 IS NOT NULL
  AND arrival_airport IS NOT NULL AND arrival_airport_code_1 IS NOT NULL AND arrival_airport_code_2 IS NOT NULL
  AND link IS NOT NULL
