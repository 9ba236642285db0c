-- Every stop update `c` in the trip feed of the decoded snapshots.
SELECT *, unnest(e.trip_update.stop_time_update) AS c,
       (generate_subscripts(e.trip_update.stop_time_update, 1) - 1)::INTEGER AS child_pos
FROM {entities} WHERE feed = 'trip'
