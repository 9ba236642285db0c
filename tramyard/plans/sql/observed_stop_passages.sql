WITH fixes AS (
    SELECT source_id, trip_id, trip_start_date, route_id, feed_time,
           radians(position_latitude) AS lat, radians(position_longitude) AS lon
    FROM vehicle_positions
    WHERE trip_id <> '' AND trip_start_date <> ''
      AND abs(position_latitude) <= 90 AND abs(position_longitude) <= 180
      AND (position_latitude <> 0 OR position_longitude <> 0)
    QUALIFY oid = max(oid) OVER (PARTITION BY source_id, trip_id, trip_start_date, feed_time)),
steps AS (
    SELECT *, row_number() OVER run AS step, lag(feed_time) OVER run AS since,
           lag(lat) OVER run AS lat0, lag(lon) OVER run AS lon0
    FROM fixes WINDOW run AS (PARTITION BY source_id, trip_id, trip_start_date ORDER BY feed_time)),
served AS (
    SELECT DISTINCT route_id, stop_id, radians(stop_lat) AS lat1, radians(stop_lon) AS lon1
    FROM route_stops JOIN stops USING (stop_id)
    WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)),
triangles AS (
    -- The metres of the step, from its start to the stop, and from the stop to its end.
    SELECT *, epoch(feed_time - since) AS seconds,
           [12742000 * asin(least(1, sqrt(sin((p[3] - p[1]) / 2) ** 2
                                          + cos(p[1]) * cos(p[3]) * sin((p[4] - p[2]) / 2) ** 2)))
            FOR p IN [[lat0, lon0, lat, lon], [lat0, lon0, lat1, lon1], [lat1, lon1, lat, lon]]] AS m
    FROM steps JOIN served USING (route_id) WHERE since IS NOT NULL),
passes AS (
    SELECT *, if(m[2] = 0, 0, seconds * m[2] / (m[2] + m[3])) AS delay,
           step - row_number() OVER (PARTITION BY source_id, trip_id, trip_start_date, stop_id
                                     ORDER BY step) AS chain
    FROM triangles WHERE seconds <= 300 AND m[1] <= 40 * seconds AND m[2] + m[3] - m[1] <= 100)
SELECT source_id, trip_id, trip_start_date, stop_id, min(since) AS started_at,
       max(feed_time) AS ended_at, min_by(delay, step) AS first_pass_seconds,
       epoch(max(since) - min(since)) + max_by(delay, step) AS last_pass_seconds
FROM passes GROUP BY source_id, trip_id, trip_start_date, stop_id, chain
