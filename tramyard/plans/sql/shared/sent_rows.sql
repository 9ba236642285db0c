-- The table and position of every row that the decoded snapshots give.
SELECT CASE feed WHEN 'trip' THEN 'trip_updates' WHEN 'alert' THEN 'alerts'
                 ELSE 'vehicle_positions' END AS table_name,
       load_id, feed, entity_pos, -1 AS child_pos
FROM {entities}
UNION ALL SELECT 'stop_time_updates', load_id, feed, entity_pos, child_pos FROM {sent_stops}
UNION ALL SELECT 'entity_selectors', load_id, feed, entity_pos, child_pos FROM {sent_selectors}
