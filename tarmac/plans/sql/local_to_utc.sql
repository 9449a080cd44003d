-- Each distinct (airport, date text, clock, zone) of the details as a UTC time.
WITH q AS (
  SELECT departure_airport_code AS airport_code, departure_date AS date_text, departure_time_estimate AS clock, departure_timezone AS zone FROM flight_details
  UNION
  SELECT departure_airport_code, departure_date, departure_time_actual, departure_timezone FROM flight_details
  UNION
  SELECT arrival_airport_code, arrival_date, landing_time_estimate, arrive_timezone FROM flight_details
  UNION
  SELECT arrival_airport_code, arrival_date, landing_time_actual, arrive_timezone FROM flight_details
), o AS (
  SELECT *, coalesce(
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = q.zone AND z.airport_code = q.airport_code),
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = q.zone AND z.airport_code IS NULL),
    CASE WHEN regexp_full_match(q.zone, '[+-][0-9]{2}([0-9]{2})?')
         THEN (CASE WHEN substr(q.zone, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(q.zone, 2, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(nullif(substr(q.zone, 4, 2), '') AS INTEGER), 0))
    END) AS off FROM q AS q WHERE q.clock IS NOT NULL
)
SELECT airport_code, date_text, clock, zone, CASE WHEN (CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(clock, 1, 2) AS INTEGER) * 60 + CAST(substr(clock, 4, 2) AS INTEGER) END) IS NOT NULL AND (off) IS NOT NULL THEN CAST(CASE WHEN regexp_matches(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$') THEN CAST(try_strptime(regexp_extract(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 1) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 2) || '-' || regexp_extract(regexp_replace(regexp_replace(split_part(date_text, chr(40), 1), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日$', 3), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) + to_minutes(CAST((CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(clock, 1, 2) AS INTEGER) * 60 + CAST(substr(clock, 4, 2) AS INTEGER) END) - (off) AS BIGINT)) END AS utc FROM o
