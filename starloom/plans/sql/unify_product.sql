-- uses: clean_crm_prd, clean_erp_cat
SELECT prd_id AS product_key, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
       prd_start_dt AS start_date, prd_cost AS cost, prd_line AS product_line, coalesce(cat, 'n/a') AS category,
       coalesce(subcat, 'n/a') AS subcategory, coalesce(maintenance, 'n/a') AS maintenance,
       product.dwh_create_date AS change_timestamp
FROM clean_crm_prd AS product
LEFT JOIN clean_erp_cat ON id = cat_id
