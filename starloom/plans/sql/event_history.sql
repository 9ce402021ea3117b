WITH states AS (
    SELECT user_id, event_type, value, ts
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_type DESC NULLS LAST, value DESC NULLS LAST) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts)
            - row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts) AS run
    FROM states
),
versions AS (
    SELECT user_id, event_type, value, min(ts) OVER same_run AS __START_AT
    FROM runs
    WINDOW same_run AS (PARTITION BY user_id, event_type, run)
    QUALIFY ts = max(ts) OVER same_run
)
SELECT *, lead(__START_AT) OVER (PARTITION BY user_id ORDER BY __START_AT) AS __END_AT FROM versions
