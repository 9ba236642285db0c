-- The stop that the timetable serves most often.
SELECT stop_id FROM route_stops GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1
