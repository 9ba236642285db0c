SELECT source_id, id_entity, effect,
       count(*) FILTER (inside) AS n_inside, count(*) FILTER (NOT inside) AS n_outside,
       avg(arrival_delay) FILTER (inside) AS delay_inside,
       avg(arrival_delay) FILTER (NOT inside) AS delay_outside
FROM (SELECT a.source_id, a.id_entity, a.effect, f.arrival_delay,
             (coalesce(active_start, 0) = 0 OR active_start <= arrival_time)
                 AND (coalesce(active_end, 0) = 0 OR arrival_time < active_end) AS inside
      FROM {latest_alerts} a
      JOIN (SELECT DISTINCT alert_id, route_id FROM entity_selectors) s ON s.alert_id = a.oid
      JOIN {final_arrivals} f ON f.source_id = a.source_id AND f.route_id = s.route_id
      WHERE f.route_id <> '' AND f.arrival_delay IS NOT NULL)
GROUP BY 1, 2, 3
HAVING n_inside > 0
