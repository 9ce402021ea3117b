-- uses: clean_erp_loc, clean_crm_cust
SELECT cid, cntry, erp.dwh_create_date AS erp_loaded_at, cst_id, crm.dwh_create_date AS crm_loaded_at
FROM clean_erp_loc AS erp
LEFT JOIN clean_crm_cust AS crm
    ON cst_key = cid
   AND crm.dwh_create_date BETWEEN erp.dwh_create_date - INTERVAL 7 DAYS AND erp.dwh_create_date + INTERVAL 7 DAYS
