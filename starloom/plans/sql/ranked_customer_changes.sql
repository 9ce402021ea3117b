-- The applicable CRM rows; of a customer's rows, the one with the smaller precedence wins.
-- uses: clean_crm_cust
SELECT *, row_number() OVER (
              PARTITION BY cst_id
              ORDER BY cst_create_date DESC, dwh_create_date DESC, cst_key DESC NULLS LAST,
                       cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC,
                       cst_gndr DESC
          ) AS precedence
FROM clean_crm_cust
WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
