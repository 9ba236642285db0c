WITH trips AS (
    SELECT DISTINCT load_id, trip_id, trip_start_date, true AS in_trips
    FROM trip_updates WHERE trip_id <> '' AND trip_start_date <> ''
), vehicles AS (
    SELECT DISTINCT load_id, trip_id, trip_start_date, true AS in_vehicles
    FROM vehicle_positions WHERE trip_id <> '' AND trip_start_date <> ''
), runs AS (
    SELECT * FROM trips FULL JOIN vehicles USING (load_id, trip_id, trip_start_date)
)
SELECT source_id, loaded_at::DATE AS load_date, count(DISTINCT load_id) AS n_loads,
       count(*) FILTER (in_trips AND in_vehicles) AS n_both,
       count(*) FILTER (in_trips AND in_vehicles IS NULL) AS n_trip_only,
       count(*) FILTER (in_vehicles AND in_trips IS NULL) AS n_vehicle_only
FROM feed_loads LEFT JOIN runs USING (load_id)
GROUP BY 1, 2
