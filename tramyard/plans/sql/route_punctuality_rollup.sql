SELECT CASE grouping(route, arrival_hour) WHEN 0 THEN 'route_hour' WHEN 1 THEN 'route'
            ELSE 'all' END AS grain,
       route AS route_id, arrival_hour, count(*) AS n_arrivals,
       count(*) FILTER (arrival_delay < -60) AS n_early,
       count(*) FILTER (arrival_delay > 300) AS n_late,
       avg((arrival_delay BETWEEN -60 AND 300)::INTEGER) AS on_time_share,
       avg(arrival_delay) AS mean_delay
FROM (SELECT coalesce(route_id, '') AS route, arrival_delay,
             hour(make_timestamp(arrival_time * 1000000))::INTEGER AS arrival_hour
      FROM {final_arrivals} WHERE arrival_delay IS NOT NULL)
GROUP BY ROLLUP (route, arrival_hour)
HAVING count(*) > 0
