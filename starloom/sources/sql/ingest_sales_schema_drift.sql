-- uses: landed_lines
SELECT texts[list_position(header, 'sls_ord_num')] AS sls_ord_num,
       texts[list_position(header, 'sls_prd_key')] AS sls_prd_key,
       ids[list_position(header, 'sls_cust_id')] AS sls_cust_id,
       ints[list_position(header, 'sls_order_dt')] AS sls_order_dt,
       ints[list_position(header, 'sls_ship_dt')] AS sls_ship_dt,
       ints[list_position(header, 'sls_due_dt')] AS sls_due_dt,
       ints[list_position(header, 'sls_sales')] AS sls_sales,
       ints[list_position(header, 'sls_quantity')] AS sls_quantity,
       ints[list_position(header, 'sls_price')] AS sls_price,
       [header[i] || '=' || texts[i] FOR i IN generate_series(1, len(header))
        IF header[i] <> '' AND texts[i] IS NOT NULL AND NOT (
            list_position(header, header[i]) = i AND header[i] IN (
                'sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
                'sls_sales', 'sls_quantity', 'sls_price'))] AS rescued,
       file_path
FROM landed_lines
WHERE feed = 'crm_sales_details' AND is_record
