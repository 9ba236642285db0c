WITH departures AS (
    SELECT s.oid, source_id, stop_id, trip_id, route_id, departure_time, departure_delay
    FROM trip_updates t JOIN stop_time_updates s ON s.trip_update_id = t.oid
    WHERE load_id IN {current_loads}
      AND (t.schedule_relationship IN ('CANCELED', 'DELETED')) IS NOT TRUE
      AND stop_id <> '' AND departure_time > 0 AND departure_time >= epoch(feed_time)
    QUALIFY s.oid = min(s.oid) OVER (PARTITION BY source_id, stop_id, trip_id, departure_time)
)
SELECT source_id, stop_id,
       (row_number() OVER (PARTITION BY source_id, stop_id ORDER BY departure_time, oid))::INTEGER
           AS board_rank,
       stop_name, trip_id, route_id, departure_time, departure_delay
FROM departures LEFT JOIN stops USING (stop_id)
QUALIFY board_rank <= 3
