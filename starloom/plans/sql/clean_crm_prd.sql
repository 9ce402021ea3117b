-- uses: product_rows
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       lead(prd_start_dt) OVER (
           PARTITION BY source_key
           ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, loaded_at, prd_nm NULLS FIRST, prd_cost, prd_line
       ) - 1 AS prd_end_dt,
       TIMESTAMP '2025-04-01 02:00:00' AS dwh_create_date
FROM product_rows
