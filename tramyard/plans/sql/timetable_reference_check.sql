WITH used AS (
    SELECT 'trip_updates' AS table_name, 'route_id' AS column_name, route_id AS id FROM trip_updates
    UNION ALL SELECT 'vehicle_positions', 'route_id', route_id FROM vehicle_positions
    UNION ALL SELECT 'entity_selectors', 'route_id', route_id FROM entity_selectors
    UNION ALL SELECT 'entity_selectors', 'stop_id', stop_id FROM entity_selectors
    UNION ALL SELECT 'stop_time_updates', 'stop_id', stop_id FROM stop_time_updates
), known AS (
    SELECT 'route_id' AS column_name, route_id AS id FROM routes
    UNION ALL SELECT 'stop_id', stop_id FROM stops
)
SELECT table_name, column_name, id AS unknown_id, count(*) AS n_rows,
       (SELECT min(k.id) FROM known k
        WHERE k.column_name = u.column_name
          AND translate(trim(k.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = translate(trim(u.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       ) AS suggested_id
FROM used u ANTI JOIN known USING (column_name, id)
WHERE id <> ''
GROUP BY 1, 2, 3
