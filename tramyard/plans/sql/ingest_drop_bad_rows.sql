SELECT load_id, table_name,
       count(*) FILTER (NOT dropped) AS n_kept, count(*) FILTER (dropped) AS n_dropped
FROM (SELECT *, EXISTS (SELECT 1 FROM {violations} v
                        WHERE v.load_id = r.load_id AND v.feed = r.feed
                          AND v.entity_pos = r.entity_pos AND v.child_pos IN (-1, r.child_pos))
                AS dropped
      FROM {sent_rows} r)
GROUP BY ALL
