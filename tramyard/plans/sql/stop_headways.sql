SELECT source_id, route_id, stop_sequence, count(*) AS n_headways, avg(gap) AS mean_headway,
       max(gap) AS max_headway, count(*) FILTER (gap < 120) AS n_bunched,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
FROM (SELECT *, arrival_time - lag(arrival_time) OVER (
                    PARTITION BY source_id, route_id, stop_sequence ORDER BY arrival_time) AS gap
      FROM {final_arrivals} WHERE route_id <> '')
WHERE gap <= 3600
GROUP BY 1, 2, 3
