WITH seen AS (
    SELECT * FROM {located} WHERE vehicle_id <> '' AND route_id <> ''
    QUALIFY oid = max(oid) OVER (PARTITION BY source_id, load_id, vehicle_id)
)
SELECT source_id, route_id, vehicle_a, vehicle_b, count(*) AS n_loads,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id, min(metres) AS min_metres
FROM (SELECT source_id, route_id, load_id, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
             2 * 6371000 * asin(list_distance(a.point, b.point) / 2) AS metres
      FROM seen a JOIN seen b USING (source_id, load_id, route_id))
WHERE vehicle_a < vehicle_b AND metres <= 150
GROUP BY 1, 2, 3, 4
