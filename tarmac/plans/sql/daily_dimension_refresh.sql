-- Row, new-ID and largest-ID counts of the refreshed flight master, airport and route tables.
WITH flights AS (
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
), airports AS (
WITH cand AS (
  SELECT airport, code_1, code_2, APT_id, 0 AS src, airport AS k1, code_1 AS k2, code_2 AS k3,
         CAST(NULL AS DATE) AS o_dt, 0 AS o_rank, CAST(NULL AS VARCHAR) AS o_corp, 0 AS role,
         CAST(NULL AS TIMESTAMP) AS o_qd, CAST(NULL AS INTEGER) AS o_po, CAST(NULL AS INTEGER) AS o_rp
  FROM stored_airports
  UNION ALL
  SELECT regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), departure_airport_code_1, departure_airport_code_2, CAST(NULL AS VARCHAR), 1,
         NULL, NULL, NULL, dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, 0, query_date, page_offset, row_pos
  FROM poll_rows
  UNION ALL
  SELECT regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), arrival_airport_code_1, arrival_airport_code_2, CAST(NULL AS VARCHAR), 1,
         NULL, NULL, NULL, dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, 1, query_date, page_offset, row_pos
  FROM poll_rows
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airport, code_1, code_2 ORDER BY src, k1 NULLS FIRST, k2 NULLS FIRST,
             k3 NULLS FIRST, o_dt NULLS FIRST, o_rank, o_corp NULLS FIRST, role, o_qd NULLS FIRST, o_po NULLS FIRST,
             o_rp NULLS FIRST) AS rn
    FROM cand
  ) AS t
  WHERE rn = 1 AND airport IS NOT NULL AND code_1 IS NOT NULL AND code_2 IS NOT NULL
), todo AS (
  SELECT *, row_number() OVER (ORDER BY src, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, o_dt NULLS FIRST, o_rank,
                               o_corp NULLS FIRST, role, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS n
  FROM firsts WHERE APT_id IS NULL OR APT_id = ''
), start AS (
  SELECT coalesce(max(CASE WHEN APT_id IS NOT NULL AND APT_id <> '' THEN TRY_CAST(regexp_extract(APT_id, '([0-9]+)', 1) AS BIGINT) END), 0) AS s FROM stored_airports
)
SELECT airport, code_1, code_2, APT_id FROM firsts WHERE APT_id IS NOT NULL AND APT_id <> ''
UNION ALL
SELECT airport, code_1, code_2, 'APT' || lpad(CAST(n + s AS VARCHAR), CAST(greatest(3, length(CAST(n + s AS VARCHAR))) AS INTEGER), '0') FROM todo, start
), routes AS (
WITH cand AS (
  SELECT departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, ARL_id, 0 AS src, departure_airport AS k0, departure_airport_code_1 AS k1, departure_airport_code_2 AS k2, arrival_airport AS k3, arrival_airport_code_1 AS k4, arrival_airport_code_2 AS k5,
         CAST(NULL AS DATE) AS o_dt, 0 AS o_rank, CAST(NULL AS VARCHAR) AS o_corp,
         CAST(NULL AS TIMESTAMP) AS o_qd, CAST(NULL AS INTEGER) AS o_po, CAST(NULL AS INTEGER) AS o_rp
  FROM stored_routes
  UNION ALL
  SELECT regexp_replace(replace(replace(departure_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), departure_airport_code_1, departure_airport_code_2,
         regexp_replace(replace(replace(arrival_airport, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), arrival_airport_code_1, arrival_airport_code_2, CAST(NULL AS VARCHAR), 1,
         NULL, NULL, NULL, NULL, NULL, NULL, dt, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp, query_date, page_offset, row_pos
  FROM poll_rows
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2 ORDER BY src, k0 NULLS FIRST, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, k4 NULLS FIRST, k5 NULLS FIRST,
             o_dt NULLS FIRST, o_rank, o_corp NULLS FIRST, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS rn
    FROM cand
  ) AS t
  WHERE rn = 1 AND departure_airport IS NOT NULL AND departure_airport_code_1 IS NOT NULL AND departure_airport_code_2 IS NOT NULL AND arrival_airport IS NOT NULL AND arrival_airport_code_1 IS NOT NULL AND arrival_airport_code_2 IS NOT NULL
), todo AS (
  SELECT *, row_number() OVER (ORDER BY src, k0 NULLS FIRST, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, k4 NULLS FIRST, k5 NULLS FIRST, o_dt NULLS FIRST,
                               o_rank, o_corp NULLS FIRST, o_qd NULLS FIRST, o_po NULLS FIRST, o_rp NULLS FIRST) AS n
  FROM firsts WHERE ARL_id IS NULL OR ARL_id = ''
), start AS (
  SELECT coalesce(max(CASE WHEN ARL_id IS NOT NULL AND ARL_id <> '' THEN TRY_CAST(regexp_extract(ARL_id, '([0-9]+)', 1) AS BIGINT) END), 0) AS s FROM stored_routes
)
SELECT departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, ARL_id FROM firsts WHERE ARL_id IS NOT NULL AND ARL_id <> ''
UNION ALL
SELECT departure_airport, departure_airport_code_1, departure_airport_code_2, arrival_airport, arrival_airport_code_1, arrival_airport_code_2, 'ARL' || lpad(CAST(n + s AS VARCHAR), CAST(greatest(3, length(CAST(n + s AS VARCHAR))) AS INTEGER), '0') FROM todo, start
)
SELECT 'flights' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE flight_id NOT IN (SELECT flight_id FROM stored_flights WHERE flight_id IS NOT NULL)) AS BIGINT) AS new_ids,
       max(TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT)) AS max_id
FROM flights
UNION ALL
SELECT 'airports' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE APT_id NOT IN (SELECT APT_id FROM stored_airports WHERE APT_id IS NOT NULL)) AS BIGINT) AS new_ids,
       max(TRY_CAST(regexp_extract(APT_id, '([0-9]+)', 1) AS BIGINT)) AS max_id
FROM airports
UNION ALL
SELECT 'routes' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ARL_id NOT IN (SELECT ARL_id FROM stored_routes WHERE ARL_id IS NOT NULL)) AS BIGINT) AS new_ids,
       max(TRY_CAST(regexp_extract(ARL_id, '([0-9]+)', 1) AS BIGINT)) AS max_id
FROM routes
