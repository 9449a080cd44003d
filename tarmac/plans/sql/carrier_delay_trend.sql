-- Late-arrival share per carrier and departure week (weeks start on Monday).
WITH delays AS (
  SELECT *, CASE WHEN arrival_delay_min IS NOT NULL THEN arrival_delay_min >= 15 END AS delayed
  FROM (SELECT link, corp, flight_no, departure_airport_code, arrival_airport_code, dt,
         CAST(coalesce(CASE WHEN (CASE WHEN regexp_full_match(leave_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(leave_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(leave_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(leave_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(leave_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(leave_gate_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END,
                       CASE WHEN (CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(departure_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(departure_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(departure_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END) AS INTEGER) AS departure_delay_min,
         CAST(coalesce(CASE WHEN (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(arrive_gate_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(arrive_gate_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(arrive_gate_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(arrive_gate_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END,
                       CASE WHEN (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) IS NOT NULL THEN (((CASE WHEN regexp_full_match(landing_time_actual, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_actual, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_actual, 4, 2) AS INTEGER) END) - (CASE WHEN regexp_full_match(landing_time_estimate, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(landing_time_estimate, 1, 2) AS INTEGER) * 60 + CAST(substr(landing_time_estimate, 4, 2) AS INTEGER) END) + 360) % 1440 + 1440) % 1440 - 360 END) AS INTEGER) AS arrival_delay_min
  FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY corp NULLS FIRST, flight_no NULLS FIRST, departure_airport_code NULLS FIRST, arrival_airport_code NULLS FIRST, leave_gate_estimate NULLS FIRST, leave_gate_actual NULLS FIRST, departure_time_estimate NULLS FIRST, departure_time_actual NULLS FIRST, landing_time_estimate NULLS FIRST, landing_time_actual NULLS FIRST, arrive_gate_estimate NULLS FIRST, arrive_gate_actual NULLS FIRST, dt NULLS FIRST) AS rn FROM flight_details
  ) AS t WHERE rn = 1) AS one) AS d
)
SELECT corp, CAST(date_trunc('week', dt) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE delayed) AS BIGINT) AS delayed_flights,
       count(*) FILTER (WHERE delayed) / count(*) AS delay_rate
FROM delays WHERE arrival_delay_min IS NOT NULL
GROUP BY corp, date_trunc('week', dt)
