SELECT t.oid, trip_id, route_id, feed_time, count(s.oid)::INTEGER AS n_stops,
       coalesce(list(struct_pack(stop_sequence, stop_id, arrival_time, departure_time)
                     ORDER BY s.oid) FILTER (s.oid IS NOT NULL), []) AS stop_list
FROM trip_updates t LEFT JOIN stop_time_updates s ON s.trip_update_id = t.oid
GROUP BY 1, 2, 3, 4
