SELECT source_id, vehicle_id, min(feed_time) AS started_at, max(feed_time) AS ended_at,
       count(*) AS n_fixes, avg(lat) AS latitude, avg(lon) AS longitude,
       first(trip_id ORDER BY feed_time) AS trip_id
FROM (SELECT *, sum(if(step_seconds <= 300 AND step_metres <= 25, 0, 1))
                    OVER (PARTITION BY source_id, vehicle_id ORDER BY feed_time) AS chain
      FROM {fixes})
GROUP BY source_id, vehicle_id, chain
HAVING ended_at - started_at >= INTERVAL 180 SECONDS
