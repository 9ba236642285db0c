SELECT load_id, source_id,
       CASE WHEN len(missing_feeds) > 0 THEN 'incomplete'
            WHEN last_fetched_at - first_fetched_at > INTERVAL 60 SECONDS THEN 'late'
            ELSE 'complete' END AS status,
       missing_feeds, first_fetched_at, last_fetched_at
FROM (SELECT *, [f FOR f IN ['alert', 'trip', 'vehicle'] IF NOT list_contains(feeds, f)]
                    AS missing_feeds
      FROM (SELECT load_id, source_id,
                   coalesce(list(feed) FILTER (octet_length(content) > 0), []) AS feeds,
                   min(fetched_at) FILTER (octet_length(content) > 0) AS first_fetched_at,
                   max(fetched_at) FILTER (octet_length(content) > 0) AS last_fetched_at
            FROM feed_files GROUP BY 1, 2))
