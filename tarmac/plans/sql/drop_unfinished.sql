-- Stored detail rows of flights that landed and have an arrival date.
SELECT flight_no, flight_type, flight_company, fly_distance, departure_airport_code, departure_city, arrival_airport_code, arrival_city, departure_date, leave_gate_estimate, leave_gate_actual, departure_time_estimate, departure_time_actual, departure_timezone, arrival_date, landing_time_estimate, landing_time_actual, arrive_gate_estimate, arrive_gate_actual, arrive_timezone, link, dt, corp FROM flight_details
WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL
