-- uses: sales_lines, scd2_customer_any_source
SELECT order_number, product_number, order_date, sales_amount, loaded_at, customer_key, __START_AT AS version_start,
       gender, marital_status, country
FROM sales_lines
ASOF LEFT JOIN scd2_customer_any_source ON customer_key = customer_id AND loaded_at >= __START_AT
