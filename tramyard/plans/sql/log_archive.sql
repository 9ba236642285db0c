SELECT DISTINCT load_id, source_id, strftime(closed_at, '%Y/%m/%d/%H') AS folder, log_name,
       strlen(log_text) AS n_bytes, sha256(log_text) AS sha256
FROM run_logs WHERE log_text IS NOT NULL
