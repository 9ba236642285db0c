-- Every entity `e` of the decoded snapshots, with its position.
SELECT load_id, source_id, feed, header_time,
       unnest(entity) AS e, (generate_subscripts(entity, 1) - 1)::INTEGER AS entity_pos
FROM {snapshots}
