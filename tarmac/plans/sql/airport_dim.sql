-- Distinct airports: stored rows first, then per day and carrier all departures before all arrivals.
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
