WITH names(table_name) AS (
    VALUES ('trip_updates'), ('stop_time_updates'), ('alerts'), ('entity_selectors'),
           ('vehicle_positions'))
SELECT table_name, source_id, count(load_id) AS n_written,
       count(*) FILTER (load_id IN {current_loads}) AS n_visible,
       count(*) FILTER (load_id IN {current_loads}) AS n_on_disk
FROM names CROSS JOIN (SELECT DISTINCT source_id FROM feed_loads)
LEFT JOIN {stored_rows} USING (table_name, source_id)
GROUP BY table_name, source_id
