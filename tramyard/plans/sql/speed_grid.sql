SELECT floor(lat * 200)::INTEGER AS cell_lat, floor(lon * 200)::INTEGER AS cell_lon,
       hour(feed_time)::INTEGER AS feed_hour, count(*) AS n_fixes,
       count(DISTINCT (source_id, vehicle_id)) AS n_vehicles,
       count(*) FILTER (position_speed > 0) AS n_moving,
       avg(position_speed) FILTER (position_speed > 0) AS mean_speed
FROM {fixes} WHERE trip_id <> '' AND position_speed BETWEEN 0 AND 40
GROUP BY 1, 2, 3
