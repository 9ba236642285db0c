-- The newest prediction of each run at each stop sequence.
SELECT * FROM {predictions}
QUALIFY row_number() OVER (PARTITION BY source_id, trip_id, trip_start_date, stop_sequence
                           ORDER BY feed_time DESC, oid DESC) = 1
