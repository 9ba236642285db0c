-- The decoded snapshots, each once.
SELECT * FROM feed_messages QUALIFY row_number() OVER (PARTITION BY load_id, feed) = 1
