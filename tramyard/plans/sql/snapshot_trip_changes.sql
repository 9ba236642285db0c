WITH states AS (
    SELECT load_id, next_load_id, source_id, trip_id, trip_start_date,
           [coalesce(route_id, ''), coalesce(vehicle_id, ''), coalesce(schedule_relationship, '')]
               AS state
    FROM trip_updates
    JOIN (SELECT *, lead(load_id) OVER (PARTITION BY source_id ORDER BY load_id) AS next_load_id
          FROM feed_loads) USING (source_id, load_id)
    WHERE trip_id <> '' AND trip_start_date <> ''
    QUALIFY oid = max(oid) OVER (PARTITION BY load_id, source_id, trip_id, trip_start_date)
), carried AS (
    SELECT next_load_id AS load_id, source_id, trip_id, trip_start_date, state AS was
    FROM states WHERE next_load_id IS NOT NULL
)
SELECT load_id, source_id, trip_id, trip_start_date,
       CASE WHEN was IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       coalesce(state, was)[1] AS route_id, coalesce(state, was)[2] AS vehicle_id,
       coalesce(state, was)[3] AS schedule_relationship
FROM states FULL JOIN carried USING (load_id, source_id, trip_id, trip_start_date)
WHERE state IS DISTINCT FROM was
