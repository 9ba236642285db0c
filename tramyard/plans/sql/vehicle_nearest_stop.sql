WITH places AS (
    SELECT stop_id, stop_lat,
           [cos(radians(stop_lat)) * cos(radians(stop_lon)),
            cos(radians(stop_lat)) * sin(radians(stop_lon)), sin(radians(stop_lat))] AS place
    FROM stops
    WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0)
), nearest AS (
    SELECT oid, stop_id, 2 * 6371000 * asin(list_distance(point, place) / 2) AS metres
    FROM {located} JOIN places ON stop_lat BETWEEN lat - 0.002 AND lat + 0.002
    WHERE metres <= 200
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY metres, stop_id) = 1
)
SELECT oid, stop_id, metres FROM {located} LEFT JOIN nearest USING (oid)
