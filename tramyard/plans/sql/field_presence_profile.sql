WITH records AS (
    SELECT source_id, unnest(['trip_id', 'route_id', 'start_date']) AS field_name,
           unnest([e.trip_update.trip.trip_id = '', e.trip_update.trip.route_id = '',
                   e.trip_update.trip.start_date = '']) AS is_default
    FROM {entities} WHERE feed = 'trip'
    UNION ALL
    SELECT source_id,
           unnest(['stop_id', 'stop_sequence', 'arrival.delay', 'arrival.time', 'departure.delay',
                   'departure.time']),
           unnest([c.stop_id = '', c.stop_sequence = 0, c.arrival.delay = 0, c.arrival.time = 0,
                   c.departure.delay = 0, c.departure.time = 0])
    FROM {sent_stops}
    UNION ALL
    SELECT source_id, unnest(['latitude', 'bearing', 'speed']),
           unnest([e.vehicle.position.latitude = 0, e.vehicle.position.bearing = 0,
                   e.vehicle.position.speed = 0])
    FROM {entities} WHERE feed = 'vehicle'
    UNION ALL
    SELECT source_id, 'route_type', c.route_type = 0 FROM {sent_selectors}
)
SELECT source_id, field_name, count(*) AS n_records, count(*) - count(is_default) AS n_absent,
       count(*) FILTER (is_default) AS n_default
FROM records GROUP BY 1, 2
