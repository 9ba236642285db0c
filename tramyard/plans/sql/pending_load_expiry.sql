WITH loads AS (
    SELECT load_id, min(source_id) AS source_id,
           max(fetched_at) < (SELECT max(fetched_at) - INTERVAL 6 HOURS FROM feed_files) AS stale,
           coalesce(list(DISTINCT feed) FILTER (octet_length(content) > 0), []) AS feeds
    FROM feed_files GROUP BY load_id
)
SELECT load_id, source_id, if(stale, 'given_up', 'waiting') AS status,
       string_agg(feed || ':missing', ',' ORDER BY feed) AS reasons,
       if(stale, 0, len(feeds))::INT AS n_feeds_held
FROM loads JOIN (VALUES ('alert'), ('trip'), ('vehicle')) AS known (feed)
    ON NOT list_contains(feeds, feed)
GROUP BY ALL
