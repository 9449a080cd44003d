-- Flights whose first sighting is incomplete, each column from its first sighting that has it; IDs follow the refreshed master's.
WITH sightings AS (
  SELECT * REPLACE (regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS departure_airport,
                    regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS arrival_airport),
         row_number() OVER (ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST,
                            query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS o
  FROM poll_rows WHERE link IS NOT NULL AND link NOT IN (SELECT link FROM stored_flights)
), firsts AS (
  SELECT *, flight_no IS NOT NULL
            AND corp IS NOT NULL
            AND flight_type IS NOT NULL
            AND departure_airport IS NOT NULL
            AND departure_airport_code_1 IS NOT NULL
            AND departure_airport_code_2 IS NOT NULL
            AND arrival_airport IS NOT NULL
            AND arrival_airport_code_1 IS NOT NULL
            AND arrival_airport_code_2 IS NOT NULL
            AND query_date IS NOT NULL AS complete
  FROM sightings QUALIFY row_number() OVER (PARTITION BY link ORDER BY o) = 1
), filled AS (
  SELECT link, min(o) AS o,
         first(flight_no ORDER BY o) FILTER (flight_no IS NOT NULL) AS flight_no,
         first(corp ORDER BY o) FILTER (corp IS NOT NULL) AS corp,
         first(flight_type ORDER BY o) FILTER (flight_type IS NOT NULL) AS flight_type,
         first(departure_airport ORDER BY o) FILTER (departure_airport IS NOT NULL) AS departure_airport,
         first(departure_airport_code_1 ORDER BY o) FILTER (departure_airport_code_1 IS NOT NULL) AS departure_airport_code_1,
         first(departure_airport_code_2 ORDER BY o) FILTER (departure_airport_code_2 IS NOT NULL) AS departure_airport_code_2,
         first(arrival_airport ORDER BY o) FILTER (arrival_airport IS NOT NULL) AS arrival_airport,
         first(arrival_airport_code_1 ORDER BY o) FILTER (arrival_airport_code_1 IS NOT NULL) AS arrival_airport_code_1,
         first(arrival_airport_code_2 ORDER BY o) FILTER (arrival_airport_code_2 IS NOT NULL) AS arrival_airport_code_2,
         first(query_date ORDER BY o) FILTER (query_date IS NOT NULL) AS query_date
  FROM sightings WHERE link IN (SELECT link FROM firsts WHERE NOT complete)
  GROUP BY link
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY o) + (SELECT count(*) FROM firsts WHERE complete)
            + (SELECT coalesce(max(TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT)), 0) FROM stored_flights) AS n
  FROM filled WHERE flight_no IS NOT NULL
    AND corp IS NOT NULL
    AND flight_type IS NOT NULL
    AND departure_airport IS NOT NULL
    AND departure_airport_code_1 IS NOT NULL
    AND departure_airport_code_2 IS NOT NULL
    AND arrival_airport IS NOT NULL
    AND arrival_airport_code_1 IS NOT NULL
    AND arrival_airport_code_2 IS NOT NULL
    AND query_date IS NOT NULL
)
SELECT 'FLT_' || lpad(CAST(n AS VARCHAR), CAST(greatest(3, length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS flight_id, flight_no, corp, flight_type,
       departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date
FROM numbered
