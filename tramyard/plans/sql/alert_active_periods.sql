SELECT load_id, entity_pos, period_pos, e.id AS entity_id,
       coalesce(['UNKNOWN_CAUSE', 'OTHER_CAUSE', 'TECHNICAL_PROBLEM', 'STRIKE', 'DEMONSTRATION',
                 'ACCIDENT', 'HOLIDAY', 'WEATHER', 'MAINTENANCE', 'CONSTRUCTION',
                 'POLICE_ACTIVITY', 'MEDICAL_EMERGENCY'][greatest(e.alert.cause, 0)],
                'UNKNOWN_CAUSE') AS cause,
       coalesce(['NO_SERVICE', 'REDUCED_SERVICE', 'SIGNIFICANT_DELAYS', 'DETOUR',
                 'ADDITIONAL_SERVICE', 'MODIFIED_SERVICE', 'OTHER_EFFECT', 'UNKNOWN_EFFECT',
                 'STOP_MOVED', 'NO_EFFECT', 'ACCESSIBILITY_ISSUE'][greatest(e.alert.effect, 0)],
                'UNKNOWN_EFFECT') AS effect,
       coalesce(p.start, 0) AS active_start, coalesce(p."end", 0) AS active_end,
       CASE WHEN header_time IS NOT NULL
            THEN active_start <= header_time AND (active_end = 0 OR header_time < active_end)
       END AS in_force
FROM (SELECT *, unnest(e.alert.active_period) AS p,
             (generate_subscripts(e.alert.active_period, 1) - 1)::INTEGER AS period_pos
      FROM {entities} WHERE feed = 'alert')
