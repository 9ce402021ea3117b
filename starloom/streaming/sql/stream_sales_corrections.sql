-- uses: clean_crm_sales
SELECT * FROM clean_crm_sales
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sls_ord_num, sls_prd_key
    ORDER BY dwh_create_date DESC, sls_quantity DESC NULLS LAST, sls_sales DESC NULLS LAST, sls_price DESC NULLS LAST,
             sls_cust_id DESC NULLS LAST, sls_order_dt DESC NULLS LAST, sls_ship_dt DESC NULLS LAST,
             sls_due_dt DESC NULLS LAST
) = 1
