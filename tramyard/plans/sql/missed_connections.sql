WITH calls AS (
    SELECT *, arrival_time - arrival_delay AS planned FROM {final_arrivals}
    WHERE arrival_delay IS NOT NULL AND stop_id <> '' AND route_id <> ''),
connections AS (
    SELECT feeder.stop_id, feeder.route_id AS from_route_id, onward.route_id AS to_route_id,
           greatest(onward.arrival_time, onward.departure_time) < feeder.arrival_time + 60 AS missed
    FROM calls feeder JOIN calls onward
      ON feeder.stop_id = onward.stop_id AND feeder.route_id <> onward.route_id
     AND onward.planned - feeder.planned BETWEEN 120 AND 900
    QUALIFY row_number() OVER (PARTITION BY feeder.oid, onward.route_id
                               ORDER BY onward.planned, onward.oid) = 1)
SELECT stop_id, from_route_id, to_route_id, count(*) AS n_connections,
       count(*) FILTER (missed) AS n_missed, avg(missed::INT) AS missed_share
FROM connections GROUP BY ALL
