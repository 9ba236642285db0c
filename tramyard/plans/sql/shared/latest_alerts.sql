-- The newest listing of each alert.
SELECT * FROM alerts WHERE id_entity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id, id_entity ORDER BY load_id DESC, oid DESC) = 1
