-- Each (airport, zone) of the details resolved to a fixed offset in minutes.
WITH pairs AS (
  SELECT departure_airport_code AS airport_code, departure_timezone AS zone FROM flight_details WHERE departure_timezone IS NOT NULL
  UNION
  SELECT arrival_airport_code, arrive_timezone FROM flight_details WHERE arrive_timezone IS NOT NULL
)
SELECT p.airport_code, p.zone, CAST(coalesce(
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = p.zone AND z.airport_code = p.airport_code),
    (SELECT min(offset_min) FROM zone_offsets z WHERE z.abbr = p.zone AND z.airport_code IS NULL),
    CASE WHEN regexp_full_match(p.zone, '[+-][0-9]{2}([0-9]{2})?')
         THEN (CASE WHEN substr(p.zone, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(p.zone, 2, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(nullif(substr(p.zone, 4, 2), '') AS INTEGER), 0))
    END) AS INTEGER) AS offset_min FROM pairs AS p
