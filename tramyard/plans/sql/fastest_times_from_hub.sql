WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_stop_id, to_stop_id, times[(n + 1) // 2] AS cost FROM {segments}
), best(stop_id, label) USING KEY (stop_id) AS (
    SELECT stop_id, [0, 0]::BIGINT[] FROM {hub}
    UNION ALL
    SELECT l.to_stop_id, min([b.label[1] + l.cost, b.label[2] + 1])
    FROM best b
    JOIN links l ON l.from_stop_id = b.stop_id
    LEFT JOIN recurring.best known ON known.stop_id = l.to_stop_id
    WHERE known.stop_id IS NULL OR [b.label[1] + l.cost, b.label[2] + 1] < known.label
    GROUP BY 1
)
SELECT stop_id, label[1] AS travel_seconds, label[2]::INTEGER AS n_links FROM best
