SELECT source_id, vehicle_id, feed_time::DATE AS feed_date, count(*) AS n_fixes,
       count(*) FILTER (step_seconds <= 300 AND step_metres / step_seconds > 40) AS n_jumps,
       coalesce(sum(step_metres) FILTER (step_seconds <= 300 AND step_metres / step_seconds <= 40),
                0) AS metres
FROM {fixes} GROUP BY 1, 2, 3
