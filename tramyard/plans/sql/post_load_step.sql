WITH updates AS (
    SELECT source_id, feed_time FROM trip_updates
    UNION ALL
    SELECT source_id, make_timestamp(coalesce(header_time, 0) * 1000000)
    FROM {entities} WHERE feed = 'trip' AND load_id IN {new_loads}
)
SELECT source_id, count(*) AS n_trip_updates, max(feed_time) AS latest_feed_time,
       count(*) FILTER (feed_time >= newest - INTERVAL 7 DAYS) AS n_within_interval
FROM (SELECT *, max(feed_time) OVER (PARTITION BY source_id) AS newest FROM updates)
GROUP BY source_id
