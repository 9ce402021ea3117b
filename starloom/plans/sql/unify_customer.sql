-- uses: scd1_customer, clean_erp_cust, clean_erp_loc
SELECT cst_id AS customer_key, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
       cst_marital_status AS marital_status, cst_create_date AS create_date,
       coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birthdate, cntry AS country,
       customer.dwh_create_date AS change_timestamp
FROM scd1_customer AS customer
LEFT JOIN clean_erp_cust AS person ON person.cid = cst_key
LEFT JOIN clean_erp_loc AS place ON place.cid = cst_key
