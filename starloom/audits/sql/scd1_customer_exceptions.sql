-- uses: clean_crm_cust
SELECT *,
       CASE WHEN cst_id IS NULL THEN 'null_key'
            WHEN cst_create_date IS NULL THEN 'null_sequence'
            WHEN count(DISTINCT (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr))
                 OVER (PARTITION BY cst_id, cst_create_date) > 1 THEN 'conflict'
       END AS reason
FROM clean_crm_cust
QUALIFY reason IS NOT NULL
