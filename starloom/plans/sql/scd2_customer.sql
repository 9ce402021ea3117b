-- uses: winning_customer_changes, person_per_load, location_per_load
WITH stamps AS (
    SELECT *, coalesce(lead(dwh_create_date) OVER (PARTITION BY cst_id ORDER BY dwh_create_date),
                       TIMESTAMP '9999-12-31') AS next_stamp
    FROM winning_customer_changes
),
states AS (
    SELECT cst_id AS customer_key, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
           cst_marital_status AS marital_status, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
           bdate AS birthdate, cntry AS country, cst_create_date AS create_date, stamps.dwh_create_date AS moment
    FROM stamps
    ASOF LEFT JOIN person_per_load AS person ON person.cid = cst_key AND next_stamp > person.dwh_create_date
    ASOF LEFT JOIN location_per_load AS place ON place.cid = cst_key AND next_stamp > place.dwh_create_date
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY moment)
            - row_number() OVER (PARTITION BY customer_key, gender, marital_status, country, birthdate ORDER BY moment)
              AS run
    FROM states
),
versions AS (
    SELECT * EXCLUDE (moment, run), min(moment) OVER same_run AS __START_AT
    FROM runs
    WINDOW same_run AS (PARTITION BY customer_key, gender, marital_status, country, birthdate, run)
    QUALIFY moment = max(moment) OVER same_run
)
SELECT *, lead(__START_AT) OVER (PARTITION BY customer_key ORDER BY __START_AT) AS __END_AT FROM versions
