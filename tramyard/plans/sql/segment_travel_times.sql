SELECT from_stop_id, to_stop_id, n AS n_times, list_avg(times) AS mean_seconds,
       times[(n + 1) // 2] AS median_seconds, times[(9 * n + 9) // 10] AS p90_seconds
FROM {segments}
