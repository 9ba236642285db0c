-- Every row of the five tables, children under their parent's snapshot.
SELECT 'trip_updates' AS table_name, 'trip' AS feed, source_id, load_id, feed_time FROM trip_updates
UNION ALL SELECT 'alerts', 'alert', source_id, load_id, feed_time FROM alerts
UNION ALL SELECT 'vehicle_positions', 'vehicle', source_id, load_id, feed_time
          FROM vehicle_positions
UNION ALL SELECT 'stop_time_updates', 'trip', source_id, load_id, feed_time
          FROM stop_time_updates s JOIN trip_updates t ON t.oid = s.trip_update_id
UNION ALL SELECT 'entity_selectors', 'alert', source_id, load_id, feed_time
          FROM entity_selectors s JOIN alerts a ON a.oid = s.alert_id
