SELECT t.oid AS trip_oid, p.oid AS position_oid, source_id, trip_id,
       date_diff('second', t.feed_time, p.feed_time) AS lag_seconds,
       nullif(t.vehicle_id, '') = nullif(p.vehicle_id, '') AS same_vehicle
FROM trip_updates t JOIN vehicle_positions p USING (source_id, trip_id, trip_start_date)
WHERE trip_id <> '' AND trip_start_date <> '' AND abs(lag_seconds) <= 30
  AND least(t.feed_time, p.feed_time) > TIMESTAMP '1970-01-01'
