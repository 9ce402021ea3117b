-- uses: scd1_customer, clean_erp_cust, clean_erp_loc
WITH mentions (customer_number, source) AS (
    SELECT cst_key, 'crm' FROM scd1_customer
    UNION ALL SELECT cid, 'person' FROM clean_erp_cust
    UNION ALL SELECT cid, 'location' FROM clean_erp_loc
),
conflicts AS (
    SELECT cid FROM scd1_customer JOIN clean_erp_cust ON cid = cst_key
    WHERE cst_gndr <> gen AND 'n/a' NOT IN (cst_gndr, gen)
)
SELECT customer_number,
       count(*) FILTER (source = 'crm') AS crm_rows,
       count(*) FILTER (source = 'person') AS person_rows,
       count(*) FILTER (source = 'location') AS location_rows,
       CASE WHEN crm_rows = 0 THEN 'erp_only' WHEN person_rows + location_rows = 0 THEN 'crm_only'
            WHEN person_rows > 0 AND location_rows > 0 THEN 'complete' ELSE 'partial' END AS status,
       customer_number IN (SELECT cid FROM conflicts) AS gender_conflict
FROM mentions
WHERE customer_number IS NOT NULL
GROUP BY customer_number
