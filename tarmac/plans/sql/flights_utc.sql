-- Finished flights, one row per link, with take-off and landing times in UTC.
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
