WITH checked AS (
    SELECT oid, trip_update_id, [
        if(coalesce(stop_sequence, 0) = 0 AND coalesce(stop_id, '') = '', 'no_stop', NULL),
        if(nullif(stop_sequence, 0) <= lag(nullif(stop_sequence, 0) IGNORE NULLS) OVER w,
           'sequence_order', NULL),
        if(nullif(arrival_time, 0) < lag(nullif(arrival_time, 0) IGNORE NULLS) OVER w,
           'time_order', NULL),
        if(nullif(departure_time, 0) < nullif(arrival_time, 0), 'leaves_before_arrival', NULL),
        if(arrival_delay NOT BETWEEN -10800 AND 10800
           OR departure_delay NOT BETWEEN -10800 AND 10800, 'wild_delay', NULL)] AS rules
    FROM stop_time_updates WINDOW w AS (PARTITION BY trip_update_id ORDER BY oid)
)
SELECT * FROM (SELECT oid, unnest(rules) AS rule, trip_update_id FROM checked)
WHERE rule IS NOT NULL
