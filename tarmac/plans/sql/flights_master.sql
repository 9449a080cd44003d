-- Stored master plus cleaned first sightings of new links; new IDs follow the largest stored number.
WITH cand AS (
  SELECT flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2,
         arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date,
         0 AS src, CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END AS idn, CAST(NULL AS DATE) AS o_dt, 0 AS o_rank, CAST(NULL AS VARCHAR) AS o_corp,
         CAST(NULL AS TIMESTAMP) AS o_qd, CAST(NULL AS INTEGER) AS o_po, CAST(NULL AS INTEGER) AS o_rp
  FROM stored_flights
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), flight_no, corp, flight_type, regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), departure_airport_code_1,
         departure_airport_code_2, regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), arrival_airport_code_1, arrival_airport_code_2, link, query_date,
         1, CAST(NULL AS BIGINT), dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos
  FROM poll_rows
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY src, idn NULLS FIRST, o_dt NULLS FIRST, o_rank,
                                 o_corp NULLS FIRST, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS rn
    FROM cand
  ) AS t
  WHERE rn = 1 AND flight_no IS NOT NULL AND corp IS NOT NULL AND flight_type IS NOT NULL
    AND departure_airport IS NOT NULL AND departure_airport_code_1 IS NOT NULL AND departure_airport_code_2 IS NOT NULL
    AND arrival_airport IS NOT NULL AND arrival_airport_code_1 IS NOT NULL AND arrival_airport_code_2 IS NOT NULL
    AND link IS NOT NULL AND query_date IS NOT NULL
), todo AS (
  SELECT *, row_number() OVER (ORDER BY src, idn NULLS FIRST, o_dt NULLS FIRST, o_rank, o_corp NULLS FIRST,
                               o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST, link) AS n
  FROM firsts WHERE flight_id IS NULL OR flight_id = ''
), start AS (
  SELECT coalesce(max(CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END), 0) AS s FROM stored_flights
)
SELECT flight_id, flight_no, corp, flight_type, departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date FROM firsts WHERE flight_id IS NOT NULL AND flight_id <> ''
UNION ALL
SELECT 'FLT_' || lpad(CAST(n + s AS VARCHAR), CAST(greatest(3, length(CAST(n + s AS VARCHAR))) AS INTEGER), '0'), flight_no, corp, flight_type, departure_airport, departure_airport_code_1,
       departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, link, query_date
FROM todo, start
