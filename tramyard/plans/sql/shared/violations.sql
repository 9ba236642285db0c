-- The values of the decoded snapshots that cannot be stored.
-- The trip relationships 2, 5 and 6 are those whose names have more than nine letters.
WITH parents AS (
    SELECT *, -1 AS child_pos,
           if(feed = 'trip', e.trip_update.trip, e.vehicle.trip) AS trip,
           if(feed = 'trip', e.trip_update.vehicle, e.vehicle.vehicle) AS vehicle,
           e.alert.active_period[1] AS period
    FROM {entities}
), checked AS (
    SELECT load_id, feed, entity_pos, child_pos, [
        if(header_time > 253402300799, 'feed_time header_time', NULL),
        if(regexp_full_match(e.id, ' *[+-]?[0-9]+ *') AND try_cast(e.id AS INTEGER) IS NOT NULL,
           NULL, 'id_entity entity_id')] AS faults
    FROM parents
    UNION ALL
    SELECT load_id, feed, entity_pos, child_pos, [
        if(length(trip.trip_id) > 100, 'trip_id too_long', NULL),
        if(length(trip.route_id) > 10, 'route_id too_long', NULL),
        if(length(trip.start_time) > 8, 'trip_start_time too_long', NULL),
        if(length(trip.start_date) > 10, 'trip_start_date too_long', NULL),
        if(feed = 'trip' AND trip.schedule_relationship IN (2, 5, 6),
           'schedule_relationship too_long', NULL),
        if(length(vehicle.id) > 20, 'vehicle_id too_long', NULL),
        if(length(vehicle.label) > 15, 'vehicle_label too_long', NULL),
        if(length(vehicle.license_plate) > 10, 'vehicle_license_plate too_long', NULL)]
    FROM parents WHERE feed <> 'alert'
    UNION ALL
    SELECT load_id, feed, entity_pos, child_pos, [
        if(len(e.alert.active_period) > 0, NULL, 'active_start no_period'),
        if(period.start NOT BETWEEN -2147483648 AND 2147483647, 'active_start out_of_range', NULL),
        if(period."end" NOT BETWEEN -2147483648 AND 2147483647, 'active_end out_of_range', NULL)]
    FROM parents WHERE feed = 'alert'
    UNION ALL
    SELECT load_id, 'alert', entity_pos, -1, [field || ' too_long']
    FROM {chosen_texts}
    WHERE lang = 'it'
      AND length(chosen) > CASE field WHEN 'url' THEN 300 WHEN 'header_text' THEN 1000 ELSE 4000 END
    UNION ALL
    SELECT load_id, feed, entity_pos, child_pos, [
        if(c.stop_sequence NOT BETWEEN -2147483648 AND 2147483647,
           'stop_sequence out_of_range', NULL),
        if(length(c.stop_id) > 10, 'stop_id too_long', NULL),
        if(c.arrival.time NOT BETWEEN -2147483648 AND 2147483647,
           'arrival_time out_of_range', NULL),
        if(c.departure.time NOT BETWEEN -2147483648 AND 2147483647,
           'departure_time out_of_range', NULL),
        if(e.trip_update.trip.schedule_relationship IN (2, 5, 6),
           'schedule_relationship too_long', NULL)]
    FROM {sent_stops}
    UNION ALL
    SELECT load_id, feed, entity_pos, child_pos, [
        if(length(c.agency_id) > 15, 'agency_id too_long', NULL),
        if(length(c.route_id) > 10, 'route_id too_long', NULL),
        if(length(c.stop_id) > 10, 'stop_id too_long', NULL),
        if(length(c.trip.trip_id) > 100, 'trip_id too_long', NULL),
        if(length(c.trip.route_id) > 10, 'trip_route_id too_long', NULL),
        if(length(c.trip.start_time) > 8, 'trip_start_time too_long', NULL),
        if(length(c.trip.start_date) > 10, 'trip_start_date too_long', NULL)]
    FROM {sent_selectors}
)
SELECT load_id, feed, entity_pos, child_pos,
       split_part(fault, ' ', 1) AS column_name, split_part(fault, ' ', 2) AS rule
FROM (SELECT *, unnest(faults) AS fault FROM checked)
WHERE fault IS NOT NULL
