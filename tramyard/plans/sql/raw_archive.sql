SELECT DISTINCT load_id, feed, source_id, strftime(fetched_at, '%Y/%m/%d/%H') AS folder,
       string_split(string_split(path, '/')[-1], '.')[1]
           || strftime(fetched_at, '_%Y%m%d_%H%M%S.pb') AS archive_name,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM feed_files WHERE content IS NOT NULL
