SELECT load_id, entity_pos, child_pos AS stop_pos, e.trip_update.trip.trip_id AS trip_id,
       c.stop_sequence AS stop_sequence, c.stop_id AS stop_id,
       c.arrival.delay AS arrival_delay, c.arrival.time AS arrival_time,
       c.arrival.uncertainty AS arrival_uncertainty,
       c.departure.delay AS departure_delay, c.departure.time AS departure_time,
       c.departure.uncertainty AS departure_uncertainty,
       CASE e.trip_update.trip.schedule_relationship
            WHEN 1 THEN 'ADDED' WHEN 2 THEN 'UNSCHEDULED' WHEN 3 THEN 'CANCELED'
            WHEN 5 THEN 'REPLACEMENT' WHEN 6 THEN 'DUPLICATED' WHEN 7 THEN 'DELETED'
            ELSE 'SCHEDULED' END AS trip_relationship,
       CASE c.schedule_relationship
            WHEN 1 THEN 'SKIPPED' WHEN 2 THEN 'NO_DATA' WHEN 3 THEN 'UNSCHEDULED'
            ELSE 'SCHEDULED' END AS stop_relationship
FROM {sent_stops}
