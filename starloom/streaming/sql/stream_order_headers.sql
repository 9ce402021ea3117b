-- uses: sales_lines
SELECT order_number, min(customer_id) AS customer_id, min(order_date) AS order_date,
       max(shipping_date) AS last_ship_date, count(*) AS line_count, count(DISTINCT product_number) AS product_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue, count(shipping_date) = count(*) AS fully_shipped,
       max(loaded_at) AS last_loaded_at
FROM sales_lines
WHERE order_number IS NOT NULL
GROUP BY order_number
