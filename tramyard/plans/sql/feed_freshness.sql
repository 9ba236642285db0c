WITH timed AS (
    SELECT load_id, feed, floor(epoch(fetched_at))::BIGINT - header_time AS age,
           header_time = lag(header_time) OVER w AS unchanged,
           header_time < max(header_time) OVER w AS late
    FROM {snapshots} WHERE header_time BETWEEN 1 AND 253402300799
    WINDOW w AS (PARTITION BY source_id, feed ORDER BY load_id)
)
SELECT source_id, feed, count(*) AS n_snapshots, count(*) - count(age) AS n_untimed,
       count(*) FILTER (unchanged) AS n_unchanged, count(*) FILTER (late) AS n_late,
       count(*) FILTER (age > 90) AS n_stale, avg(age) AS mean_age, max(age) AS max_age
FROM {snapshots} LEFT JOIN timed USING (load_id, feed)
GROUP BY 1, 2
