-- The loads of decoded snapshots that are complete, faultless and not committed yet.
SELECT load_id FROM feed_messages GROUP BY load_id HAVING count(DISTINCT feed) = 3
EXCEPT SELECT load_id FROM {violations}
EXCEPT SELECT load_id FROM feed_loads
