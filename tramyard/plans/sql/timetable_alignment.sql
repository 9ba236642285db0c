WITH starts AS (
    SELECT oid AS trip_oid, route_id, string_split(trip_start_time, ':') AS clock,
           epoch(try_strptime(trip_start_date, '%Y%m%d'))::BIGINT
               + 3600 * try_cast(clock[1] AS INTEGER) + 60 * try_cast(clock[2] AS INTEGER)
               + try_cast(clock[3] AS INTEGER) AS start
    FROM trip_updates
    WHERE schedule_relationship = 'SCHEDULED' AND regexp_full_match(trip_start_date, '[0-9]{8}')
      AND regexp_full_match(trip_start_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
), reports AS (
    SELECT trip_update_id AS trip_oid, stop_sequence, arg_max(arrival_time, oid) AS arrival_time
    FROM stop_time_updates WHERE arrival_time > 0 GROUP BY 1, 2
)
SELECT trip_oid, stop_sequence, stop_id, start + offset_seconds AS scheduled_time,
       last_value(arrival_time - scheduled_time IGNORE NULLS)
           OVER (PARTITION BY trip_oid ORDER BY stop_sequence) AS delay_seconds,
       scheduled_time + delay_seconds AS expected_time, arrival_time IS NOT NULL AS is_reported
FROM starts JOIN route_stops USING (route_id) LEFT JOIN reports USING (trip_oid, stop_sequence)
QUALIFY delay_seconds IS NOT NULL
