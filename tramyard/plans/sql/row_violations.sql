SELECT load_id, table_name, entity_pos, child_pos, column_name, rule
FROM {violations} JOIN {sent_rows} USING (load_id, feed, entity_pos, child_pos)
