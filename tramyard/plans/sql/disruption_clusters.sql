WITH RECURSIVE placed AS MATERIALIZED (
    SELECT source_id, id_entity, active_start, active_end,
           unnest(['route ' || nullif(route_id, ''), 'stop ' || nullif(stop_id, '')]) AS place
    FROM {latest_alerts} a JOIN entity_selectors s ON s.alert_id = a.oid
    WHERE 0 < active_start AND active_start < active_end
), links AS MATERIALIZED (
    SELECT DISTINCT source_id, a.id_entity AS member, b.id_entity AS neighbour
    FROM placed a JOIN placed b USING (source_id, place)
    WHERE a.active_start < b.active_end AND b.active_start < a.active_end
), connected(source_id, id_entity, member) AS (
    SELECT source_id, id_entity, id_entity FROM {latest_alerts}
    UNION
    SELECT source_id, id_entity, neighbour FROM connected JOIN links USING (source_id, member)
)
SELECT source_id, id_entity, min(member) AS cluster_id, count(*) AS cluster_size
FROM connected GROUP BY 1, 2
