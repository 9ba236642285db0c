-- The sorted travel times between each two neighbouring stops.
SELECT from_stop_id, to_stop_id, list(seconds ORDER BY seconds) AS times, count(*) AS n
FROM (SELECT lag(stop_id) OVER run AS from_stop_id, stop_id AS to_stop_id,
             arrival_time - lag(arrival_time) OVER run AS seconds
      FROM {final_arrivals}
      WINDOW run AS (PARTITION BY source_id, trip_id, trip_start_date ORDER BY stop_sequence))
WHERE from_stop_id <> '' AND to_stop_id <> '' AND seconds BETWEEN 1 AND 3600
GROUP BY ALL
