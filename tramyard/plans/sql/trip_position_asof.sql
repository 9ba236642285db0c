SELECT t.oid AS trip_oid, p.oid AS position_oid, p.position_latitude, p.position_longitude,
       date_diff('second', p.feed_time, t.feed_time) AS age_seconds
FROM trip_updates t
LEFT JOIN {located} p
       ON p.source_id = t.source_id AND p.vehicle_id = t.vehicle_id AND p.vehicle_id <> ''
      AND p.feed_time BETWEEN t.feed_time - INTERVAL 120 SECONDS AND t.feed_time
QUALIFY row_number() OVER (PARTITION BY t.oid ORDER BY p.feed_time DESC, p.oid DESC) = 1
