WITH runs AS (
    SELECT *, schedule_relationship IN ('CANCELED', 'DELETED') AS canceled,
           bool_or(schedule_relationship = 'SCHEDULED') OVER run AS was_scheduled
    FROM trip_updates WHERE trip_id <> '' AND trip_start_date <> ''
    WINDOW run AS (PARTITION BY source_id, trip_id, trip_start_date)
    QUALIFY row_number() OVER (run ORDER BY feed_time DESC, oid DESC) = 1
)
SELECT source_id, trip_start_date, coalesce(route_id, '') AS route_id, count(*) AS n_runs,
       count(*) FILTER (canceled) AS n_canceled,
       count(*) FILTER (schedule_relationship = 'ADDED') AS n_added,
       count(*) FILTER (canceled AND was_scheduled) AS n_canceled_midway,
       n_canceled / n_runs AS canceled_share
FROM runs GROUP BY 1, 2, 3
