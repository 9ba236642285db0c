SELECT make_timestamp((header_time // 300 - back) * 300000000) AS window_start, route_id,
       count(*) AS n_predictions, count(*) FILTER (delay > 300) AS n_late, avg(delay) AS mean_delay,
       max(delay) AS max_delay
FROM (SELECT header_time, coalesce(e.trip_update.trip.route_id, '') AS route_id,
             c.arrival.delay AS delay, unnest([0, 1, 2]) AS back
      FROM {sent_stops})
WHERE header_time BETWEEN 1 AND 2147483647 AND delay IS NOT NULL
GROUP BY 1, 2
