WITH readings AS (
    SELECT source_id, e.trip_update.trip.trip_id AS trip_id,
           e.trip_update.trip.start_date AS trip_start_date, load_id,
           first(c.arrival.delay ORDER BY entity_pos, child_pos) AS delay
    FROM {sent_stops}
    WHERE c.arrival.delay IS NOT NULL AND trip_id <> '' AND trip_start_date <> ''
    GROUP BY 1, 2, 3, 4
), states AS (
    SELECT *, coalesce(lag(CASE WHEN delay >= 300 THEN true WHEN delay <= 240 THEN false END
                           IGNORE NULLS) OVER (PARTITION BY source_id, trip_id, trip_start_date
                                               ORDER BY load_id), false) AS was_open
    FROM readings
), alarms AS (
    SELECT *, max(load_id) FILTER (NOT was_open) OVER (
                  PARTITION BY source_id, trip_id, trip_start_date ORDER BY load_id)
              AS opened_load_id
    FROM states WHERE was_open OR delay >= 300
)
SELECT source_id, trip_id, trip_start_date, opened_load_id,
       max(load_id) FILTER (delay <= 240) AS cleared_load_id,
       count(*) FILTER (delay > 240) AS n_readings, max(delay) AS peak_delay
FROM alarms GROUP BY 1, 2, 3, 4
