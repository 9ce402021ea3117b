-- uses: sales_lines
SELECT order_number, product_number, sales_amount, loaded_at, cst_id AS customer_key,
       CASE WHEN known_since <= loaded_at THEN 'matched' WHEN known_since > loaded_at THEN 'repaired'
            ELSE 'unresolved' END AS status,
       CASE WHEN cst_id IS NOT NULL THEN greatest(known_since, loaded_at) END AS resolved_at
FROM sales_lines
LEFT JOIN (
    SELECT cst_id, min(loaded_at) AS known_since FROM crm_cust_info WHERE cst_create_date IS NOT NULL GROUP BY cst_id
) ON cst_id = customer_id
