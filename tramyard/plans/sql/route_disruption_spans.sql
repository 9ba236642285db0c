WITH periods AS (
    SELECT DISTINCT a.oid, s.route_id, active_start AS begins,
           coalesce(nullif(active_end, 0), epoch(feed_time)::BIGINT) AS ends
    FROM {latest_alerts} a JOIN entity_selectors s ON s.alert_id = a.oid
    WHERE effect IN ('NO_SERVICE', 'REDUCED_SERVICE', 'SIGNIFICANT_DELAYS', 'DETOUR')
      AND begins > 0 AND ends > begins AND s.route_id <> ''
), openings AS (
    SELECT DISTINCT route_id, begins FROM periods p
    WHERE NOT EXISTS (SELECT 1 FROM periods q
                      WHERE q.route_id = p.route_id AND q.begins < p.begins AND q.ends >= p.begins)
)
SELECT p.route_id, o.begins AS span_start, max(ends) AS span_end, count(*) AS n_alerts
FROM periods p ASOF JOIN openings o ON o.route_id = p.route_id AND p.begins >= o.begins
GROUP BY 1, 2
