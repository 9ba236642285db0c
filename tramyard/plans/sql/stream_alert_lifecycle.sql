SELECT source_id, id_entity, first_load_id, load_id AS last_load_id, n_listings, cause, effect,
       active_end, header_text, feed_time
FROM {latest_alerts}
JOIN (SELECT source_id, id_entity, min(load_id) AS first_load_id, count(*) AS n_listings
      FROM alerts GROUP BY 1, 2) USING (source_id, id_entity)
