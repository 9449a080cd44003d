-- Late-arrival rate per carrier of sighted flights with finished details; carrier from the first sighting.
WITH firsts AS (
  SELECT link, corp FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY dt NULLS FIRST, coalesce(list_position(['EVA', 'CAL', 'SJX', 'TTW'], corp) - 1, 4), corp NULLS FIRST, query_date NULLS FIRST, page_offset NULLS FIRST, row_pos NULLS FIRST) AS rn FROM poll_rows WHERE link IS NOT NULL
  ) AS t WHERE rn = 1
), finished AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY flight_no NULLS FIRST, departure_airport_code NULLS FIRST, arrival_airport_code NULLS FIRST, leave_gate_estimate NULLS FIRST, leave_gate_actual NULLS FIRST, departure_time_estimate NULLS FIRST, departure_time_actual NULLS FIRST, landing_time_estimate NULLS FIRST, landing_time_actual NULLS FIRST, arrive_gate_estimate NULLS FIRST, arrive_gate_actual NULLS FIRST) AS rn FROM (SELECT * FROM flight_details WHERE landing_time_actual IS NOT NULL AND arrival_date IS NOT NULL)
  ) AS t WHERE rn = 1
), joined AS (
  SELECT f.* EXCLUDE (corp, rn), s.corp FROM finished f JOIN firsts s USING (link)
), d AS (
  SELECT link, corp,
         CAST(coalesce(CASE WHEN (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END,
                       CASE WHEN (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END) AS INTEGER) AS arrival_delay_min
  FROM joined
), delays AS (
  SELECT *, arrival_delay_min >= 15 AS delayed FROM d
)
SELECT corp, CAST(count(*) AS BIGINT) AS flights, CAST(count(*) FILTER (WHERE delayed) AS BIGINT) AS delayed_flights,
       count(*) FILTER (WHERE delayed) / count(*) AS delay_rate, CAST(avg(arrival_delay_min) AS DOUBLE) AS avg_arrival_delay_min
FROM delays WHERE arrival_delay_min IS NOT NULL
GROUP BY ROLLUP (corp)
