SELECT experiment, run_id, kind, name, event_id, logged_at, text_value,
       if(isnan(num_value), NULL, num_value) AS num_value, step,
       count(DISTINCT event_id) OVER entry AS n_events
FROM tracking_events WHERE kind IN ('status', 'param', 'tag', 'artifact', 'metric')
WINDOW entry AS (PARTITION BY experiment, run_id, kind, name)
QUALIFY row_number() OVER (
    entry ORDER BY if(kind = 'metric', step, 0) DESC NULLS LAST, logged_at DESC, event_id DESC) = 1
