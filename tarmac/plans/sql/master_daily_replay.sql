-- The master after running the daily master job once per day in date order: a link enters on the
-- earliest day whose first row is complete; new IDs follow entry day and crawl order.
WITH stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END NULLS FIRST, flight_id NULLS FIRST) AS rn
    FROM stored_flights
  ) AS s WHERE rn = 1 AND flight_no IS NOT NULL AND corp IS NOT NULL AND flight_type IS NOT NULL AND departure_airport IS NOT NULL AND departure_airport_code_1 IS NOT NULL AND departure_airport_code_2 IS NOT NULL AND arrival_airport IS NOT NULL AND arrival_airport_code_1 IS NOT NULL AND arrival_airport_code_2 IS NOT NULL AND link IS NOT NULL AND query_date IS NOT NULL
), day_first AS (
  SELECT * FROM (
    SELECT CAST(NULL AS VARCHAR) AS flight_id, flight_no, corp, flight_type, regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS departure_airport,
           departure_airport_code_1, departure_airport_code_2, regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS arrival_airport,
           arrival_airport_code_1, arrival_airport_code_2, link, query_date, dt, page_offset, row_pos,
           row_number() OVER (PARTITION BY link, dt ORDER BY coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos) AS rn
    FROM poll_rows
  ) AS d WHERE rn = 1 AND flight_no IS NOT NULL AND corp IS NOT NULL AND flight_type IS NOT NULL AND departure_airport IS NOT NULL AND departure_airport_code_1 IS NOT NULL AND departure_airport_code_2 IS NOT NULL AND arrival_airport IS NOT NULL AND arrival_airport_code_1 IS NOT NULL AND arrival_airport_code_2 IS NOT NULL AND link IS NOT NULL AND query_date IS NOT NULL
), entry AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt) AS rn2 FROM day_first
  ) AS e WHERE rn2 = 1 AND link NOT IN (SELECT link FROM stored)
), start AS (
  SELECT coalesce(max(CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END), 0) AS s FROM stored_flights
), todo AS (
  SELECT 0 AS src, CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END AS idn, CAST(NULL AS DATE) AS dt, 0 AS rk, CAST(NULL AS VARCHAR) AS o_corp,
         CAST(NULL AS TIMESTAMP) AS qd, CAST(NULL AS INTEGER) AS po, CAST(NULL AS INTEGER) AS rp, flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date
  FROM stored WHERE flight_id IS NULL OR flight_id = ''
  UNION ALL
  SELECT 1, NULL, dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos, flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date FROM entry
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY src, idn NULLS FIRST, dt NULLS FIRST, rk, o_corp NULLS FIRST, qd NULLS FIRST,
                               po NULLS FIRST, rp NULLS FIRST, link) AS n
  FROM todo
)
SELECT flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date FROM stored WHERE flight_id IS NOT NULL AND flight_id <> ''
UNION ALL
SELECT 'FLT_' || lpad(CAST(n + s AS VARCHAR), CAST(greatest(3, length(CAST(n + s AS VARCHAR))) AS INTEGER), '0') AS flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date FROM numbered, start
