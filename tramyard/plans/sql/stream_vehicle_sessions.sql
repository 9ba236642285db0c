WITH reports AS (
    SELECT *, feed_time - lag(feed_time) OVER (PARTITION BY source_id, vehicle_id
                                               ORDER BY feed_time) > INTERVAL 300 SECONDS AS opens
    FROM vehicle_positions WHERE vehicle_id <> '' AND feed_time > TIMESTAMP '1970-01-01'
)
SELECT source_id, vehicle_id, min(feed_time) AS started_at, max(feed_time) AS ended_at,
       count(*) AS n_reports, count(*) FILTER (trip_id <> '') AS n_in_service
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_id, vehicle_id
                                              ORDER BY feed_time) AS spell
      FROM reports)
GROUP BY source_id, vehicle_id, spell
