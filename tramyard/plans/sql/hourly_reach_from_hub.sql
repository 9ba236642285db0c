WITH RECURSIVE rides AS MATERIALIZED (
    SELECT a.stop_id AS from_stop_id, a.arrival_time AS leaves,
           b.stop_id AS to_stop_id, b.arrival_time AS arrives
    FROM {final_arrivals} a JOIN {final_arrivals} b USING (source_id, trip_id, trip_start_date)
    WHERE b.stop_sequence > a.stop_sequence AND b.arrival_time >= a.arrival_time
      AND a.stop_id <> '' AND b.stop_id <> ''
), best(start, stop_id, reached) USING KEY (start, stop_id) AS (
    SELECT start, {hub}, start
    FROM (SELECT floor(epoch(min(loaded_at)))::BIGINT AS start
          FROM feed_loads GROUP BY date_trunc('hour', loaded_at))
    UNION ALL
    SELECT b.start, r.to_stop_id, min(r.arrives)
    FROM best b
    JOIN rides r
      ON r.from_stop_id = b.stop_id AND r.leaves >= b.reached + 60 AND r.arrives <= b.start + 7200
    LEFT JOIN recurring.best known ON known.start = b.start AND known.stop_id = r.to_stop_id
    WHERE known.reached IS NULL OR r.arrives < known.reached
    GROUP BY 1, 2
)
SELECT date_trunc('hour', make_timestamp(start * 1000000)) AS start_hour, stop_id,
       reached - start AS travel_seconds
FROM best
