SELECT source_id, (floor(horizon / 300) * 5)::INTEGER AS horizon_minutes, count(*) AS n_predictions,
       avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       avg((miss BETWEEN -60 AND 60)::INTEGER) AS within_minute_share
FROM (SELECT source_id, f.arrival_time - epoch(p.feed_time) AS horizon,
             p.arrival_time - f.arrival_time AS miss
      FROM {final_arrivals} f
      JOIN {predictions} p USING (source_id, trip_id, trip_start_date, stop_sequence)
      WHERE f.arrival_time <= epoch(f.feed_time) + 90 AND p.feed_time < f.feed_time)
WHERE horizon BETWEEN 0 AND 1799
GROUP BY 1, 2
