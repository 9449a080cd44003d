-- One above the largest ID number of each stored table, 1 when there is none.
SELECT 'stored_flights' AS table_name, CAST(coalesce(max(CASE WHEN flight_id IS NOT NULL AND flight_id <> '' THEN TRY_CAST(regexp_extract(flight_id, '([0-9]+)', 1) AS BIGINT) END), 0) + 1 AS BIGINT) AS next_start FROM stored_flights
UNION ALL
SELECT 'stored_airports', CAST(coalesce(max(CASE WHEN APT_id IS NOT NULL AND APT_id <> '' THEN TRY_CAST(regexp_extract(APT_id, '([0-9]+)', 1) AS BIGINT) END), 0) + 1 AS BIGINT) FROM stored_airports
UNION ALL
SELECT 'stored_routes', CAST(coalesce(max(CASE WHEN ARL_id IS NOT NULL AND ARL_id <> '' THEN TRY_CAST(regexp_extract(ARL_id, '([0-9]+)', 1) AS BIGINT) END), 0) + 1 AS BIGINT) FROM stored_routes
