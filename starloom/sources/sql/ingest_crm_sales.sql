-- uses: landed_lines
SELECT texts[1] AS sls_ord_num, texts[2] AS sls_prd_key, ids[3] AS sls_cust_id, ints[4] AS sls_order_dt,
       ints[5] AS sls_ship_dt, ints[6] AS sls_due_dt, ints[7] AS sls_sales, ints[8] AS sls_quantity,
       ints[9] AS sls_price, file_path
FROM landed_lines
WHERE feed = 'crm_sales_details' AND accepted AND is_record
