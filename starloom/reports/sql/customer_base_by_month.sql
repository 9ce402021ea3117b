-- uses: scd2_customer_any_source
WITH snapshots AS (
    SELECT customer_key, country, marital_status, moment
    FROM (
        SELECT *, unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS moment
        FROM scd2_customer_any_source
    )
    WHERE __START_AT <= moment AND coalesce(__END_AT, 'infinity') > moment
)
SELECT present.moment::DATE AS snapshot_date, present.country, present.marital_status, count(*) AS customers,
       count(*) - count(previous.customer_key) AS new_customers
FROM snapshots AS present
LEFT JOIN snapshots AS previous
    ON previous.customer_key = present.customer_key AND previous.moment = present.moment - INTERVAL 1 MONTH
WHERE present.moment >= '2022-02-01'
GROUP BY ALL
