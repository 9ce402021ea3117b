-- uses: clean_crm_cust, clean_crm_prd, clean_crm_sales, clean_erp_loc, clean_erp_cust, clean_erp_cat
SELECT 'silver.' || dataset AS dataset, expectation, passed, row_count - passed AS failed
FROM (
    SELECT 'crm_cust_info_clean_stage', 'valid_cst_id', count(cst_id), count(*) FROM clean_crm_cust
    UNION ALL SELECT 'crm_prd_info_clean', 'valid_prd_id', count(prd_id), count(*) FROM clean_crm_prd
    UNION ALL
    SELECT 'crm_prd_info_clean', 'non_negative_cost', count(*) FILTER (prd_cost >= 0), count(*) FROM clean_crm_prd
    UNION ALL SELECT 'crm_sales_details_clean', 'valid_sls_ord_num', count(sls_ord_num), count(*) FROM clean_crm_sales
    UNION ALL
    SELECT 'crm_sales_details_clean', 'positive_quantity', count(*) FILTER (sls_quantity > 0), count(*)
    FROM clean_crm_sales
    UNION ALL SELECT 'erp_loc_a101_clean', 'valid_cid', count(cid), count(*) FROM clean_erp_loc
    UNION ALL SELECT 'erp_cust_az12_clean', 'valid_cid', count(cid), count(*) FROM clean_erp_cust
    UNION ALL
    SELECT 'erp_cust_az12_clean', 'valid_bdate_range', count(*) FILTER (bdate IS DISTINCT FROM dwh_create_date::DATE),
           count(*)
    FROM clean_erp_cust
    UNION ALL SELECT 'erp_px_cat_g1v2_clean', 'valid_id', count(id), count(*) FROM clean_erp_cat
) AS counts (dataset, expectation, passed, row_count)
