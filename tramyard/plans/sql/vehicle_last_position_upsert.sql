WITH stored AS (
    SELECT source_id, vehicle_id, struct_pack(feed_time, load_id, lat, lon) AS was
    FROM {located} WHERE vehicle_id <> ''
    QUALIFY row_number() OVER (PARTITION BY source_id, vehicle_id
                               ORDER BY feed_time DESC, oid DESC) = 1
), sent AS (
    SELECT *, e.vehicle.vehicle.id AS vehicle_id,
           make_timestamp(header_time * 1000000) AS feed_time,
           e.vehicle.position.latitude::DOUBLE AS lat, e.vehicle.position.longitude::DOUBLE AS lon
    FROM {entities} WHERE feed = 'vehicle' AND header_time BETWEEN 1 AND 253402300799
), incoming AS (
    SELECT source_id, vehicle_id, struct_pack(feed_time, load_id, lat, lon) AS offered
    FROM sent
    WHERE vehicle_id <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY source_id, vehicle_id
                               ORDER BY feed_time DESC, load_id DESC, entity_pos DESC) = 1
), merged AS (
    SELECT source_id, vehicle_id,
           CASE WHEN was IS NULL THEN 'inserted'
                WHEN offered.feed_time > was.feed_time THEN 'updated'
                ELSE 'unchanged' END AS action,
           if(action = 'unchanged', was, offered) AS kept
    FROM stored FULL JOIN incoming USING (source_id, vehicle_id)
)
SELECT source_id, vehicle_id, action, kept.feed_time AS feed_time, kept.load_id AS load_id,
       kept.lat AS position_latitude, kept.lon AS position_longitude
FROM merged
