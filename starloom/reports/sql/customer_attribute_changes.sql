-- uses: scd2_customer_any_source
WITH attributes AS (
    SELECT customer_key, __START_AT AS changed_at,
           unnest(['gender', 'marital_status', 'country', 'birthdate']) AS attribute,
           unnest([gender, marital_status, country, birthdate::VARCHAR]) AS new_value
    FROM scd2_customer_any_source
),
changes AS (
    SELECT *, lag(new_value) OVER in_time AS old_value, first(changed_at) OVER in_time AS first_seen
    FROM attributes
    WINDOW in_time AS (PARTITION BY customer_key, attribute ORDER BY changed_at)
    QUALIFY changed_at > first_seen AND old_value IS DISTINCT FROM new_value
)
SELECT customer_key, changed_at, attribute, old_value, new_value,
       lag(changed_at, 1, first_seen) OVER (PARTITION BY customer_key, attribute ORDER BY changed_at) AS old_since
FROM changes
