-- One position per vehicle and feed time, with the step from the one before.
SELECT *, epoch(feed_time) - epoch(lag(feed_time) OVER vehicle) AS step_seconds,
       2 * 6371000 * asin(list_distance(point, lag(point) OVER vehicle) / 2) AS step_metres
FROM (SELECT * FROM {located} WHERE vehicle_id <> ''
      QUALIFY oid = max(oid) OVER (PARTITION BY source_id, vehicle_id, feed_time))
WINDOW vehicle AS (PARTITION BY source_id, vehicle_id ORDER BY feed_time)
