SELECT source_id, feed, coalesce(feed_version, '') AS feed_version,
       feed_version IS DISTINCT FROM '1.0' AS unexpected, count(*) AS n_snapshots,
       sum(len(entity))::BIGINT AS n_entities,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id
FROM {snapshots} GROUP BY 1, 2, 3, 4
