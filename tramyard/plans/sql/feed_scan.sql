SELECT DISTINCT load_id, feed, source_id, octet_length(content) AS n_bytes,
       sha256(content) AS sha256
FROM feed_files WHERE octet_length(content) > 0
