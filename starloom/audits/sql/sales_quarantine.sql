-- uses: clean_crm_sales
SELECT *,
       CASE WHEN sls_quantity > 0 THEN [] ELSE ['positive_quantity'] END
       || CASE WHEN sls_ord_num IS NULL THEN ['valid_sls_ord_num'] ELSE [] END AS failed_rules
FROM clean_crm_sales
WHERE len(failed_rules) > 0
