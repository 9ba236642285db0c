SELECT coalesce(route_id, '') AS route_id, count(DISTINCT t.oid) AS n_trip_updates,
       count(*) AS n_stop_updates, sum(coalesce(arrival_delay, 0))::BIGINT AS total_arrival_delay,
       max(coalesce(arrival_delay, 0)) AS max_arrival_delay,
       (rank() OVER (ORDER BY total_arrival_delay DESC))::INTEGER AS delay_rank
FROM trip_updates t JOIN stop_time_updates s ON s.trip_update_id = t.oid
GROUP BY 1
