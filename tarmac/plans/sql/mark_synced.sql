-- Every sighting, with sync set where its link has a detail row.
SELECT query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2,
       arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, corp, dt, page_offset, row_pos,
       CAST(CASE WHEN link IN (SELECT link FROM flight_details WHERE link IS NOT NULL) THEN 1 ELSE sync END AS INTEGER) AS sync
FROM poll_rows
