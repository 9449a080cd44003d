-- The place table: every lookup request with its place details and weekly opening hours (0 when unusable).
WITH one AS (
  SELECT place_id, min(body) AS body FROM place_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
  GROUP BY place_id
), flat AS (
  SELECT json_extract_string(body, '$.result.name') AS name, place_id,
         json_extract_string(body, '$.result.business_status') AS business_status,
         CASE WHEN coalesce(json_extract_string(body, '$.result.formatted_address'), '') <> ''
              THEN json_extract_string(body, '$.result.formatted_address')
              ELSE replace(replace(replace(replace(replace(regexp_replace(json_extract_string(body, '$.result.adr_address'), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') END AS address,
         replace(json_extract_string(body, '$.result.formatted_phone_number'), ' ', '') AS phone,
         CAST(json_extract(body, '$.result.opening_hours.weekday_text') AS VARCHAR[]) AS opening_hours,
         CAST(json_extract(body, '$.result.rating') AS DOUBLE) AS rating,
         CAST(json_extract(body, '$.result.user_ratings_total') AS BIGINT) AS rating_total,
         CAST(json_extract(body, '$.result.geometry.location.lng') AS DOUBLE) AS longitude,
         CAST(json_extract(body, '$.result.geometry.location.lat') AS DOUBLE) AS latitude,
         json_extract_string(body, '$.result.url') AS map_url,
         CAST(make_timestamp(list_max(CAST(json_extract(body, '$.result.reviews[*].time') AS BIGINT[])) * 1000000) AS DATE)
           AS newest_review
  FROM one
), req AS (
  SELECT ori_name, CASE WHEN place_id IS NULL OR place_id IN ('', 'nan') THEN NULL ELSE place_id END AS pid
  FROM place_requests
), enriched AS (
SELECT r.ori_name, CASE WHEN f.place_id IS NOT NULL THEN f.name ELSE r.ori_name END AS name, r.pid AS place_id,
       f.business_status, f.address, f.phone, f.opening_hours, f.rating, f.rating_total, f.longitude, f.latitude,
       f.map_url, f.newest_review
FROM req r LEFT JOIN flat f ON r.pid = f.place_id
), w AS (
  SELECT place_id, opening_hours AS entries FROM flat
), e AS (
  SELECT place_id, entries, unnest(entries) AS entry FROM w WHERE entries IS NOT NULL
), s AS (
  SELECT place_id, entries, CASE WHEN position(': ' IN entry) > 0 THEN regexp_replace(substr(entry, position(chr(58) || chr(32) IN entry) + 2), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS sp FROM e
), h AS (
  SELECT place_id, CASE WHEN sp IS NULL THEN NULL WHEN sp = '休息' THEN 0.0 WHEN sp = '24 小時營業' THEN 24.0 WHEN list_count(list_transform(string_split(sp, chr(44)), lambda q: CASE WHEN len(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')) = 2 AND regexp_full_match(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([01]?[0-9]|2[0-3]):([0-5][0-9])') AND regexp_full_match(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([01]?[0-9]|2[0-3]):([0-5][0-9])') THEN ((((CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER) * 60 + CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 2) AS INTEGER)) - (CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER) * 60 + CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 2) AS INTEGER))) % 1440 + 1440) % 1440) / 60.0 END)) < len(string_split(sp, chr(44))) THEN NULL ELSE coalesce(list_sum(list_transform(string_split(sp, chr(44)), lambda q: CASE WHEN len(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')) = 2 AND regexp_full_match(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([01]?[0-9]|2[0-3]):([0-5][0-9])') AND regexp_full_match(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([01]?[0-9]|2[0-3]):([0-5][0-9])') THEN ((((CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER) * 60 + CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 2) AS INTEGER)) - (CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER) * 60 + CAST(regexp_extract(regexp_replace(string_split(replace(regexp_replace(q, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 2) AS INTEGER))) % 1440 + 1440) % 1440) / 60.0 END)), 0.0) END AS hours FROM s
), weekly AS (
SELECT w.place_id,
       CASE WHEN len(w.entries) = 0 THEN 0.0
            WHEN count(h.hours) < count(*) THEN NULL
            ELSE sum(h.hours) END AS weekly_hours
FROM w LEFT JOIN h USING (place_id)
WHERE w.entries IS NOT NULL
GROUP BY w.place_id, w.entries
)
SELECT en.*, coalesce(wk.weekly_hours, 0.0) AS op_hours
FROM enriched en LEFT JOIN weekly wk ON wk.place_id = en.place_id
