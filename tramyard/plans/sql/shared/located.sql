-- The valid vehicle positions, each also as a `point` on the unit sphere.
SELECT *, position_latitude AS lat, position_longitude AS lon,
       [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
        sin(radians(lat))] AS point
FROM vehicle_positions
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
