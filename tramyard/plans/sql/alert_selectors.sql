SELECT a.oid AS alert_oid, id_entity, cause, effect, header_text, feed_time, s.oid AS selector_oid,
       s.agency_id, s.route_id, s.stop_id, s.trip_id, route_name, stop_name
FROM alerts a
LEFT JOIN entity_selectors s ON s.alert_id = a.oid
LEFT JOIN routes ON routes.route_id = s.route_id
LEFT JOIN stops ON stops.stop_id = s.stop_id
