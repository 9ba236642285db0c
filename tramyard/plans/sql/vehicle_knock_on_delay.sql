WITH runs AS (
    SELECT source_id, trip_id, trip_start_date,
           last(vehicle_id ORDER BY stop_sequence) AS vehicle_id,
           first(arrival_time ORDER BY stop_sequence) AS begins,
           last(arrival_time ORDER BY stop_sequence) AS ends,
           first(arrival_delay ORDER BY stop_sequence) AS start_delay,
           last(arrival_delay ORDER BY stop_sequence) AS end_delay
    FROM {final_arrivals} GROUP BY 1, 2, 3
)
SELECT source_id, trip_id, trip_start_date, vehicle_id, lag(trip_id) OVER w AS previous_trip_id,
       begins - lag(ends) OVER w AS turnaround_seconds, lag(end_delay) OVER w AS previous_end_delay,
       start_delay
FROM runs WHERE vehicle_id <> ''
WINDOW w AS (PARTITION BY source_id, vehicle_id ORDER BY begins, trip_start_date, trip_id)
QUALIFY turnaround_seconds BETWEEN 0 AND 3600
