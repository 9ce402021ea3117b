-- uses: product_rows, clean_erp_cat
WITH product_per_load AS (
    SELECT * FROM product_rows
    WHERE prd_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prd_id, loaded_at
        ORDER BY prd_cost DESC, prd_line DESC, prd_key DESC NULLS LAST, prd_nm DESC NULLS LAST, cat_id DESC NULLS LAST,
                 prd_start_dt DESC NULLS LAST
    ) = 1
),
category_per_load AS (
    SELECT * FROM clean_erp_cat
    QUALIFY row_number() OVER (
        PARTITION BY id, dwh_create_date
        ORDER BY cat DESC NULLS LAST, subcat DESC NULLS LAST, maintenance DESC NULLS LAST
    ) = 1
),
moments AS (
    SELECT prd_id, loaded_at AS moment FROM product_per_load
    UNION
    SELECT prd_id, dwh_create_date FROM product_per_load JOIN category_per_load ON id = cat_id
),
states AS (
    SELECT moments.prd_id AS product_key, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
           coalesce(cat, 'n/a') AS category, coalesce(subcat, 'n/a') AS subcategory,
           coalesce(maintenance, 'n/a') AS maintenance, prd_cost AS cost, prd_line AS product_line,
           prd_start_dt AS start_date, moment
    FROM moments
    ASOF JOIN product_per_load AS product ON product.prd_id = moments.prd_id AND moment >= loaded_at
    ASOF LEFT JOIN category_per_load ON id = cat_id AND moment >= dwh_create_date
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY moment)
            - row_number() OVER (
                  PARTITION BY product_key, cost, category, subcategory, maintenance, product_line ORDER BY moment
              ) AS run
    FROM states
),
versions AS (
    SELECT * EXCLUDE (moment, run), min(moment) OVER same_run AS __START_AT
    FROM runs
    WINDOW same_run AS (PARTITION BY product_key, cost, category, subcategory, maintenance, product_line, run)
    QUALIFY moment = max(moment) OVER same_run
)
SELECT *, lead(__START_AT) OVER (PARTITION BY product_key ORDER BY __START_AT) AS __END_AT FROM versions
