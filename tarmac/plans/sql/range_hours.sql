-- Every distinct range piece of the stored weekday texts and the hours it covers.
WITH one AS (
  SELECT place_id, min(body) AS body FROM place_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
  GROUP BY place_id
), e AS (
  SELECT unnest(CAST(json_extract(body, '$.result.opening_hours.weekday_text') AS VARCHAR[])) AS entry FROM one
), s AS (
  SELECT CASE WHEN position(': ' IN entry) > 0 THEN regexp_replace(substr(entry, position(chr(58) || chr(32) IN entry) + 2), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS spec FROM e
), p AS (
  SELECT DISTINCT regexp_replace(unnest(string_split(spec, chr(44))), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS range_text FROM s WHERE spec IS NOT NULL
)
SELECT range_text, CASE WHEN len(string_split(replace(range_text, '–', '-'), '-')) = 2 AND regexp_full_match(regexp_replace(string_split(replace(range_text, '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([01]?[0-9]|2[0-3]):([0-5][0-9])') AND regexp_full_match(regexp_replace(string_split(replace(range_text, '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([01]?[0-9]|2[0-3]):([0-5][0-9])') THEN ((((CAST(regexp_extract(regexp_replace(string_split(replace(range_text, '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER) * 60 + CAST(regexp_extract(regexp_replace(string_split(replace(range_text, '–', '-'), '-')[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 2) AS INTEGER)) - (CAST(regexp_extract(regexp_replace(string_split(replace(range_text, '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER) * 60 + CAST(regexp_extract(regexp_replace(string_split(replace(range_text, '–', '-'), '-')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 2) AS INTEGER))) % 1440 + 1440) % 1440) / 60.0 END AS hours
FROM p WHERE range_text IS NOT NULL AND range_text NOT IN ('休息', '24 小時營業')
