WITH numbered_loads AS (
    SELECT source_id, load_id, row_number() OVER w AS load_no, lead(load_id) OVER w AS next_load_id
    FROM feed_loads WINDOW w AS (PARTITION BY source_id ORDER BY load_id)
), listings AS (
    SELECT * REPLACE (coalesce(active_start, 0) AS active_start,
                      coalesce(active_end, 0) AS active_end)
    FROM alerts JOIN numbered_loads USING (source_id, load_id)
    WHERE id_entity IS NOT NULL
    QUALIFY oid = max(oid) OVER (PARTITION BY source_id, id_entity, load_id)
), stretches AS (
    SELECT *, load_no - row_number() OVER (
                  PARTITION BY source_id, id_entity, active_start, active_end, cause, effect, url,
                               header_text, description_text
                  ORDER BY load_no) AS stretch
    FROM listings
)
SELECT source_id, id_entity,
       (row_number() OVER (PARTITION BY source_id, id_entity ORDER BY min(load_id)))::INTEGER
           AS version_no,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id, count(*) AS n_loads,
       arg_max_null(next_load_id, load_id) AS closed_load_id,
       active_start, active_end, effect, header_text
FROM stretches
GROUP BY source_id, id_entity, active_start, active_end, cause, effect, url, header_text,
         description_text, stretch
