SELECT table_name, feed_time::DATE AS feed_date,
       count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_removed
FROM (SELECT *, feed_time >= (SELECT max(loaded_at) - INTERVAL 7 DAYS FROM feed_loads)
                OR load_id IN {current_loads} AS kept
      FROM {stored_rows})
GROUP BY ALL
