-- The daily slices after folding every poll: the first row per (dt, corp, link).
SELECT dt, corp, query_date, flight_no, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, corp, link
                                 ORDER BY query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn
    FROM poll_rows
  ) AS t WHERE rn = 1) AS s
