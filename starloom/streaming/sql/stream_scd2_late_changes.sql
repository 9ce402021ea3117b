-- uses: ranked_customer_changes
WITH states AS (
    SELECT * EXCLUDE (dwh_create_date, precedence) FROM ranked_customer_changes
    QUALIFY precedence = min(precedence) OVER (PARTITION BY cst_id, cst_create_date)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date)
            - row_number() OVER (PARTITION BY cst_id, cst_marital_status, cst_gndr ORDER BY cst_create_date) AS run
    FROM states
),
versions AS (
    SELECT * EXCLUDE (cst_create_date, run), min(cst_create_date) OVER same_run AS __START_AT
    FROM runs
    WINDOW same_run AS (PARTITION BY cst_id, cst_marital_status, cst_gndr, run)
    QUALIFY cst_create_date = max(cst_create_date) OVER same_run
)
SELECT *, lead(__START_AT) OVER (PARTITION BY cst_id ORDER BY __START_AT) AS __END_AT FROM versions
