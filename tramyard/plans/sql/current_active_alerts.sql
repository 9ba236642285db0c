WITH named AS (
    SELECT alert_id, unnest([route_id, trip_route_id]) AS route, stop_id FROM entity_selectors
)
SELECT oid, source_id, id_entity, cause, effect, header_text,
       coalesce(list_sort(list(DISTINCT route) FILTER (route <> '')), []) AS route_ids,
       coalesce(list_sort(list(DISTINCT stop_id) FILTER (stop_id <> '')), []) AS stop_ids
FROM {alerts_in_force} LEFT JOIN named ON alert_id = oid
WHERE load_id IN {current_loads}
GROUP BY 1, 2, 3, 4, 5, 6
