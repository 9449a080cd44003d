-- Distinct raw airport names and their cleaned form.
WITH names AS (
  SELECT departure_airport AS raw_name FROM poll_rows WHERE departure_airport IS NOT NULL
  UNION
  SELECT arrival_airport FROM poll_rows WHERE arrival_airport IS NOT NULL
)
SELECT raw_name, regexp_replace(replace(replace(raw_name, 'Int''l', ''), 'Intl', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clean_name FROM names
