SELECT *, (SELECT count(DISTINCT r.load_id) FROM run_logs r
           WHERE r.source_id = g.source_id AND r.load_id > g.load_id AND r.load_id < g.next_load_id)
          AS n_failed_runs
FROM (SELECT load_id, source_id, lead(load_id) OVER w AS next_load_id, loaded_at AS gap_start,
             lead(loaded_at) OVER w AS gap_end,
             (floor(epoch(gap_end)) - floor(epoch(gap_start)))::BIGINT AS gap_seconds
      FROM feed_loads WINDOW w AS (PARTITION BY source_id ORDER BY load_id)) g
WHERE gap_seconds > 90
