WITH half_known AS (
    SELECT s.oid, route_id, nullif(stop_sequence, 0) AS seq, nullif(stop_id, '') AS id
    FROM stop_time_updates s JOIN trip_updates t ON t.oid = s.trip_update_id
    WHERE (seq IS NULL) <> (id IS NULL)
)
SELECT oid,
       CASE count(r.route_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'filled' ELSE 'ambiguous' END
           AS status,
       if(status = 'filled', min(r.stop_sequence), seq) AS stop_sequence,
       if(status = 'filled', min(r.stop_id), id) AS stop_id
FROM half_known h
LEFT JOIN route_stops r ON r.route_id = h.route_id AND (r.stop_sequence = seq OR r.stop_id = id)
GROUP BY oid, seq, id
