-- Every code text of the listing rows (second text of each endpoint cell) split into two codes.
WITH spans AS (
  SELECT regexp_extract_all(html, '<span dir="ltr">([^<]*)</span>', 1) AS s FROM listing_pages
), texts AS (
  SELECT DISTINCT unnest(list_filter(s, lambda x, i: i % 2 = 0)) AS code_text FROM spans
), parts AS (
  SELECT code_text, replace(replace(code_text, '(', ''), ')', '') AS t,
         string_split(replace(replace(code_text, '(', ''), ')', ''), '/') AS p
  FROM texts WHERE code_text IS NOT NULL
)
SELECT code_text,
       CASE WHEN len(p) = 1 THEN t WHEN len(p) = 2 THEN regexp_replace(p[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS code_1,
       CASE WHEN len(p) = 1 THEN t WHEN len(p) = 2 THEN regexp_replace(p[2], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS code_2
FROM parts
