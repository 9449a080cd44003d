-- Unsynced sightings crawled at least 48 elapsed hours before the as-of time.
SELECT query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, corp, dt, page_offset, row_pos, sync
FROM poll_rows
WHERE sync = 0 AND query_date <= TIMESTAMP '2025-11-02 00:00:00' - INTERVAL 48 HOUR
