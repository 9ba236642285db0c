-- After each commit, note per table and source how many rows and loads there are, their newest feed
-- time, and how many rows are older than that by more than the interval.
CREATE TABLE IF NOT EXISTS table_summary (
    commit_number BIGINT, table_name STRING, source_id BIGINT, n_rows BIGINT, n_loads BIGINT,
    latest_feed_time TIMESTAMP_NTZ, n_older BIGINT
) USING parquet;

INSERT INTO table_summary
WITH weighted AS (
    SELECT 'trip_updates' AS table_name, source_id, load_id, feed_time, 1 AS n FROM trip_updates
    UNION ALL
    SELECT 'alerts', source_id, load_id, feed_time, 1 FROM alerts
    UNION ALL
    SELECT 'vehicle_positions', source_id, load_id, feed_time, 1 FROM vehicle_positions
    UNION ALL
    SELECT 'stop_time_updates', source_id, load_id, feed_time, n
    FROM (SELECT trip_update_id AS oid, count(*) AS n FROM stop_time_updates GROUP BY ALL)
    JOIN trip_updates USING (oid)
    UNION ALL
    SELECT 'entity_selectors', source_id, load_id, feed_time, n
    FROM (SELECT alert_id AS oid, count(*) AS n FROM entity_selectors GROUP BY ALL)
    JOIN alerts USING (oid)
),
snapshots AS (
    SELECT table_name, source_id, load_id, feed_time, sum(n) AS n FROM weighted GROUP BY ALL
),
newest AS (
    SELECT table_name, source_id, max(feed_time) AS latest FROM snapshots GROUP BY ALL
)
SELECT :commit_number, table_name, source_id, sum(n), count(DISTINCT load_id), latest,
       sum(IF(feed_time < latest - :interval, n, 0))
FROM snapshots JOIN newest USING (table_name, source_id)
GROUP BY table_name, source_id, latest;
