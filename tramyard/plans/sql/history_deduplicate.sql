SELECT table_name, source_id,
       count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_removed
FROM (SELECT *, load_id = min(load_id) OVER (PARTITION BY feed, source_id, feed_time)
                OR feed_time = TIMESTAMP '1970-01-01' OR load_id IN {current_loads} AS kept
      FROM {stored_rows})
GROUP BY ALL
