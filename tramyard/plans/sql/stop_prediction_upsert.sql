SELECT source_id, trip_id, trip_start_date, stop_sequence, route_id, stop_id, arrival_time,
       arrival_delay, feed_time
FROM {final_arrivals}
