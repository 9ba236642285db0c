SELECT t.oid AS trip_oid, s.oid AS stop_oid, source_id, trip_id, route_id, vehicle_id, feed_time,
       stop_sequence, stop_id, arrival_delay, arrival_time, departure_delay, departure_time
FROM trip_updates t LEFT JOIN stop_time_updates s ON s.trip_update_id = t.oid
