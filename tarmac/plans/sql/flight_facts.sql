-- Master flights that have UTC times, with their delays.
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
), utc AS (
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY flight_no NULLS FIRST, flight_type NULLS FIRST, flight_company NULLS FIRST, fly_distance NULLS FIRST, departure_airport_code NULLS FIRST, departure_city NULLS FIRST, arrival_airport_code NULLS FIRST, arrival_city NULLS FIRST, departure_date NULLS FIRST, leave_gate_estimate NULLS FIRST, leave_gate_actual NULLS FIRST, departure_time_estimate NULLS FIRST, departure_time_actual NULLS FIRST, departure_timezone NULLS FIRST, arrival_date NULLS FIRST, landing_time_estimate NULLS FIRST, landing_time_actual NULLS FIRST, arrive_gate_estimate NULLS FIRST, arrive_gate_actual NULLS FIRST, arrive_timezone NULLS FIRST, dt NULLS FIRST, corp NULLS FIRST) AS rn FROM (SELECT * FROM flight_details WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL)
  ) AS t WHERE rn = 1
), o AS (
  SELECT *, coalesce(
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = departure_timezone AND z.airport_code = departure_airport_code),
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = departure_timezone AND z.airport_code IS NULL),
    CASE WHEN regexp_full_match(departure_timezone, '[+-][0-9]{2}([0-9]{2})?')
         THEN (CASE WHEN substr(departure_timezone, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(departure_timezone, 2, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(nullif(substr(departure_timezone, 4, 2), '') AS INTEGER), 0))
    END) AS dep_off,
            coalesce(
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = arrive_timezone AND z.airport_code = arrival_airport_code),
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = arrive_timezone AND z.airport_code IS NULL),
    CASE WHEN regexp_full_match(arrive_timezone, '[+-][0-9]{2}([0-9]{2})?')
         THEN (CASE WHEN substr(arrive_timezone, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(arrive_timezone, 2, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(nullif(substr(arrive_timezone, 4, 2), '') AS INTEGER), 0))
    END) AS arr_off
  FROM one
)
SELECT flight_no, flight_type, flight_company, fly_distance, departure_airport_code, departure_city,
       arrival_airport_code, arrival_city, leave_gate_estimate, leave_gate_actual, arrive_gate_estimate,
       arrive_gate_actual, link,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL AND (dep_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) - (dep_off) AS BIGINT)) END AS departure_time_actual_utc,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (dep_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(departure_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) - (dep_off) AS BIGINT)) END AS departure_time_estimate_utc,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL AND (arr_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) - (arr_off) AS BIGINT)) END AS arrive_time_actual_utc,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (arr_off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(arrival_date, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) - (arr_off) AS BIGINT)) END AS arrive_time_estimate_utc
FROM o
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
SELECT m.flight_id, m.link, m.corp, m.flight_no, m.departure_airport, m.arrival_airport,
       u.departure_time_actual_utc, u.arrive_time_actual_utc,
       d.departure_delay_min, d.arrival_delay_min, d.delayed
FROM master m
JOIN utc u ON u.link = m.link
LEFT JOIN delays d ON d.link = m.link
