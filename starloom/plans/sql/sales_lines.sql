-- Each cleaned order line under its business names, beside the values as delivered.
WITH spelt AS (
    SELECT *,
           [CASE WHEN digits BETWEEN 10000000 AND 99999999 THEN try_strptime(digits::VARCHAR, '%Y%m%d')::DATE END
            FOR digits IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS dates
    FROM crm_sales_details
)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       dates[1] AS order_date, dates[2] AS shipping_date, dates[3] AS due_date,
       coalesce(try_cast(sls_quantity::BIGINT * abs(sls_price::BIGINT) AS INTEGER),
                CASE WHEN sls_sales > 0 THEN sls_sales END) AS sales_amount,
       sls_quantity AS quantity,
       CASE WHEN sls_price > 0 THEN sls_price::DOUBLE WHEN sls_quantity <> 0 THEN sls_sales::DOUBLE / sls_quantity END
           AS price,
       loaded_at, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_price
FROM spelt
