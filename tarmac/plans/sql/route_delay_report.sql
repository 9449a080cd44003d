-- Late-arrival rates per route of the route table and carrier, over master flights with an arrival delay.
WITH master AS (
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
), delays AS (
WITH delays AS (
  SELECT *, CASE WHEN arrival_delay_min IS NOT NULL THEN arrival_delay_min >= 15 END AS delayed
  FROM (SELECT link, corp, flight_no, departure_airport_code, arrival_airport_code,
         CAST(coalesce(CASE WHEN (CASE WHEN regexp_full_match(leave_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(leave_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(leave_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(leave_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END,
                       CASE WHEN (CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END) AS INTEGER) AS departure_delay_min,
         CAST(coalesce(CASE WHEN (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END,
                       CASE WHEN (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END) AS INTEGER) AS arrival_delay_min
  FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY corp NULLS FIRST, flight_no NULLS FIRST, departure_airport_code NULLS FIRST, arrival_airport_code NULLS FIRST, leave_gate_estimate NULLS FIRST, leave_gate_actual NULLS FIRST, departure_time_estimate NULLS FIRST, departure_time_actual NULLS FIRST, landing_time_estimate NULLS FIRST, landing_time_actual NULLS FIRST, arrive_gate_estimate NULLS FIRST, arrive_gate_actual NULLS FIRST) AS rn FROM flight_details
  ) AS t WHERE rn = 1) AS one) AS d
)
SELECT link, corp, flight_no, departure_airport_code, arrival_airport_code, departure_delay_min, arrival_delay_min, delayed
FROM delays
)
SELECT r.ARL_id, m.corp, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE d.delayed) AS BIGINT) AS delayed_flights,
       count(*) FILTER (WHERE d.delayed) / count(*) AS delay_rate
FROM master m
JOIN routes r
  ON r.departure_airport IS NOT DISTINCT FROM m.departure_airport
 AND r.departure_airport_code_1 IS NOT DISTINCT FROM m.departure_airport_code_1
 AND r.departure_airport_code_2 IS NOT DISTINCT FROM m.departure_airport_code_2
 AND r.arrival_airport IS NOT DISTINCT FROM m.arrival_airport
 AND r.arrival_airport_code_1 IS NOT DISTINCT FROM m.arrival_airport_code_1
 AND r.arrival_airport_code_2 IS NOT DISTINCT FROM m.arrival_airport_code_2
JOIN delays d ON d.link = m.link AND d.arrival_delay_min IS NOT NULL
GROUP BY r.ARL_id, m.corp
