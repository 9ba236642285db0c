-- The stop rows of runs that have a stop sequence and an arrival time.
SELECT s.*, t.source_id, t.trip_id, t.trip_start_date, t.route_id, t.vehicle_id, t.feed_time
FROM stop_time_updates s JOIN trip_updates t ON t.oid = s.trip_update_id
WHERE t.trip_id <> '' AND t.trip_start_date <> '' AND s.arrival_time > 0 AND s.stop_sequence > 0
