-- uses: sales_lines
SELECT order_number AS sls_ord_num, product_number AS sls_prd_key, customer_id AS sls_cust_id,
       order_date AS sls_order_dt, shipping_date AS sls_ship_dt, due_date AS sls_due_dt, sales_amount AS sls_sales,
       quantity AS sls_quantity, price AS sls_price, loaded_at AS dwh_create_date
FROM sales_lines
