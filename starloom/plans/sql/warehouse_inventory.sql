-- uses: expectation_report, unify_customer, unify_product, fact_sales, dim_customers, dim_products
SELECT dataset, if(dataset LIKE '%.%', split_part(dataset, '.', 1), 'bronze') AS layer, row_count,
       coalesce(sum(failed), 0)::BIGINT AS failed_checks
FROM (
    SELECT 'crm_cust_info_raw', count(*) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info_raw', count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details_raw', count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_loc_a101_raw', count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_cust_az12_raw', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_px_cat_g1v2_raw', count(*) FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver.crm_cust_info_clean_stage', count(*) FROM clean_crm_cust
    UNION ALL SELECT 'silver.crm_prd_info_clean', count(*) FROM clean_crm_prd
    UNION ALL SELECT 'silver.crm_sales_details_clean', count(*) FROM clean_crm_sales
    UNION ALL SELECT 'silver.erp_loc_a101_clean', count(*) FROM clean_erp_loc
    UNION ALL SELECT 'silver.erp_cust_az12_clean', count(*) FROM clean_erp_cust
    UNION ALL SELECT 'silver.erp_px_cat_g1v2_clean', count(*) FROM clean_erp_cat
    UNION ALL SELECT 'silver.crm_cust_info_clean', count(*) FROM scd1_customer
    UNION ALL SELECT 'silver.customer_unified_stage', count(*) FROM unify_customer
    UNION ALL SELECT 'silver.product_unified_stage', count(*) FROM unify_product
    UNION ALL SELECT 'silver.dim_customers_scd2', count(*) FROM scd2_customer
    UNION ALL SELECT 'silver.dim_products_scd2', count(*) FROM scd2_product
    UNION ALL SELECT 'gold.fact_sales', count(*) FROM fact_sales
    UNION ALL SELECT 'gold.dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'gold.dim_products', count(*) FROM dim_products
) AS counts (dataset, row_count)
LEFT JOIN expectation_report USING (dataset)
GROUP BY dataset, row_count
