-- The listings whose period covers their own feed time.
SELECT * FROM alerts
WHERE (coalesce(active_start, 0) = 0 OR active_start <= epoch(feed_time))
  AND (coalesce(active_end, 0) = 0 OR active_end > epoch(feed_time))
