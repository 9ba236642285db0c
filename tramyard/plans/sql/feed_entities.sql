SELECT load_id, feed, entity_pos, e.id AS entity_id,
       if(regexp_full_match(e.id, ' *[+-]?[0-9]+ *'), try_cast(e.id AS INTEGER), NULL)::BIGINT
           AS id_entity,
       e.id IS NOT NULL AND count(*) OVER (PARTITION BY load_id, feed, e.id) > 1 AS id_repeated,
       CASE WHEN e.trip_update IS NOT NULL THEN 'trip_update'
            WHEN e.vehicle IS NOT NULL THEN 'vehicle'
            WHEN e.alert IS NOT NULL THEN 'alert' ELSE 'none' END AS kind,
       CASE WHEN coalesce(header_time, 0) BETWEEN 0 AND 253402300799
            THEN make_timestamp(coalesce(header_time, 0) * 1000000) END AS feed_time
FROM {entities}
