WITH versions AS (
    SELECT name, version, first(run_id ORDER BY logged_at, event_id) AS run_id FROM tracking_events
    WHERE kind = 'register' AND version IS NOT NULL GROUP BY name, version
), applied AS (
    SELECT * FROM tracking_events SEMI JOIN versions USING (name, version) WHERE text_value IS NOT NULL
), histories AS (
    SELECT name, list({'version': version, 'stage': text_value} ORDER BY logged_at, event_id) AS moves
    FROM applied WHERE kind = 'stage' GROUP BY name
), owners AS (
    SELECT name, text_value AS alias, last(version ORDER BY logged_at, event_id) AS version
    FROM applied WHERE kind = 'alias' GROUP BY name, alias
)
SELECT name AS model_name, version, run_id,
       -- The model's moves are replayed one by one, as this version sees them.
       list_reduce(coalesce(moves, []), lambda own, move: CASE
           WHEN move.version = own.version THEN move
           WHEN move.stage = 'Production' AND own.stage = 'Production'
               THEN {'version': own.version, 'stage': 'Archived'}
           ELSE own END, {'version': version, 'stage': 'None'}).stage AS stage,
       coalesce((SELECT list(alias ORDER BY alias) FROM owners o
                 WHERE o.name = v.name AND o.version = v.version), []) AS aliases,
       version = max(version) OVER (PARTITION BY name) AS is_latest
FROM versions v LEFT JOIN histories USING (name)
