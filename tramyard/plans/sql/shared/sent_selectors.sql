-- Every selector `c` in the alert feed of the decoded snapshots.
SELECT *, unnest(e.alert.informed_entity) AS c,
       (generate_subscripts(e.alert.informed_entity, 1) - 1)::INTEGER AS child_pos
FROM {entities} WHERE feed = 'alert'
