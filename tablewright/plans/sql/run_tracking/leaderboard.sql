WITH runs AS (
    SELECT experiment, run_id, min(logged_at) AS started_at,
           last(if(isnan(num_value), NULL, num_value) ORDER BY step NULLS FIRST, logged_at, event_id)
               FILTER (kind = 'metric' AND name = 'accuracy') AS accuracy,
           last(if(isnan(num_value), NULL, num_value) ORDER BY step NULLS FIRST, logged_at, event_id)
               FILTER (kind = 'metric' AND name = 'f1_macro') AS f1_macro,
           last(text_value ORDER BY logged_at, event_id)
               FILTER (kind = 'param' AND name = 'n_estimators') AS n_estimators,
           last(text_value ORDER BY logged_at, event_id)
               FILTER (kind = 'param' AND name = 'max_depth') AS max_depth
    FROM tracking_events GROUP BY experiment, run_id
)
SELECT experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, started_at DESC, run_id)
           AS place,
       * EXCLUDE (experiment)
FROM runs QUALIFY place <= 5
