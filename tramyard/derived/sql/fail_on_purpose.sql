-- A drill: name this among the scripts to see a failure recorded and the loads kept.
SELECT count(*) FROM trip_updates;
SELECT raise_error(concat('Gave up with ', :interval));
