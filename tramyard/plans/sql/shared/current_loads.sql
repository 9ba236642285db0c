-- Each source's current load.
SELECT max(load_id) FROM feed_loads GROUP BY source_id
