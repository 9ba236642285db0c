WITH sizes AS (
    SELECT name,
           (SELECT count(*) FROM {stored_rows} WHERE table_name = name) AS n_old,
           (SELECT count(*) FROM {sent_rows}
            WHERE table_name = name AND load_id IN {new_loads}) AS n_new
    FROM unnest(['trip_updates', 'stop_time_updates', 'alerts', 'entity_selectors',
                 'vehicle_positions']) AS tables(name)
)
SELECT 'failed' AS attempt, name AS table_name, n_old AS n_rows FROM sizes
UNION ALL SELECT unnest(['retried', 'repeated']), name, n_old + n_new FROM sizes
