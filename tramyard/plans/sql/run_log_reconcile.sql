WITH expected AS (
    SELECT load_id, unnest(['trip', 'alert', 'vehicle']) AS feed,
           unnest(['trip updates', 'alerts', 'vehicle']) AS noun
    FROM (SELECT load_id FROM run_logs UNION SELECT load_id FROM feed_loads)
), stored AS (
    SELECT load_id, feed, count(*) AS n FROM {stored_rows}
    WHERE table_name IN ('trip_updates', 'alerts', 'vehicle_positions') GROUP BY 1, 2
)
SELECT load_id, feed,
       nullif(regexp_extract(log_text, '(?m)INFO:Adding ([0-9]{1,18}) ' || noun || '$', 1), '')
           ::BIGINT AS n_logged,
       coalesce(n, 0) AS n_stored,
       CASE WHEN load_id NOT IN (SELECT load_id FROM feed_loads) THEN 'not_committed'
            WHEN log_name IS NULL THEN 'no_log'
            WHEN n_logged IS NULL THEN 'no_count'
            WHEN n_logged = n_stored THEN 'match' ELSE 'mismatch' END AS status
FROM expected
LEFT JOIN (SELECT DISTINCT * FROM run_logs) USING (load_id)
LEFT JOIN stored USING (load_id, feed)
