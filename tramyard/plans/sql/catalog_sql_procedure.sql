WITH committed AS (
    SELECT 1 AS commit_no, load_id FROM feed_loads
    WHERE loaded_at::DATE < (SELECT max(loaded_at)::DATE FROM feed_loads)
    UNION ALL SELECT 2, load_id FROM feed_loads
    UNION ALL SELECT 3, * FROM {current_loads}),
seen AS (
    SELECT *, max(feed_time) OVER (PARTITION BY commit_no, table_name, source_id) AS latest
    FROM committed JOIN {stored_rows} USING (load_id))
SELECT commit_no, table_name, source_id, count(*) AS n_rows, count(DISTINCT load_id) AS n_loads,
       max(feed_time) AS latest_feed_time,
       count(*) FILTER (feed_time < latest - INTERVAL 7 DAYS) AS n_older, 1::BIGINT AS n_failures
FROM seen GROUP BY commit_no, table_name, source_id
