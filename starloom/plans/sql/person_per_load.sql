-- uses: clean_erp_cust
SELECT * FROM clean_erp_cust
QUALIFY row_number() OVER (PARTITION BY cid, dwh_create_date ORDER BY bdate DESC NULLS LAST, gen DESC) = 1
