WITH updates AS (
    SELECT t.*, r.agency_id, r.route_type,
           (SELECT list(stop_id) FROM stop_time_updates WHERE trip_update_id = t.oid) AS stop_ids
    FROM trip_updates t LEFT JOIN routes r ON r.route_id = t.route_id
    WHERE t.trip_id <> '' AND t.trip_start_date <> ''
)
SELECT a.source_id, a.id_entity, t.trip_id, t.trip_start_date,
       count(DISTINCT a.load_id) AS n_loads, min(a.load_id) AS first_load_id,
       max(a.load_id) AS last_load_id
FROM {alerts_in_force} a
JOIN entity_selectors s ON s.alert_id = a.oid
JOIN updates t ON t.load_id = a.load_id
WHERE a.id_entity IS NOT NULL
  AND (concat(s.agency_id, s.route_id, s.stop_id, s.trip_id, s.trip_route_id, s.trip_start_time,
              s.trip_start_date) <> '' OR s.route_type <> 0)
  AND coalesce(s.route_id, '') IN ('', t.route_id)
  AND coalesce(s.trip_route_id, '') IN ('', t.route_id)
  AND coalesce(s.trip_id, '') IN ('', t.trip_id)
  AND coalesce(s.trip_start_date, '') IN ('', t.trip_start_date)
  AND coalesce(s.trip_start_time, '') IN ('', t.trip_start_time)
  AND coalesce(s.agency_id, '') IN ('', t.agency_id)
  AND coalesce(s.route_type, 0) IN (0, t.route_type)
  AND (coalesce(s.stop_id, '') = '' OR list_contains(t.stop_ids, s.stop_id))
GROUP BY 1, 2, 3, 4
