-- uses: sales_lines, dim_customers, dim_products
SELECT order_number,
       (SELECT product_key FROM dim_products AS product
        WHERE product.product_number = line.product_number AND start_date <= line.order_date
        ORDER BY start_date DESC, product_key DESC LIMIT 1) AS product_key,
       customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM sales_lines AS line
LEFT JOIN dim_customers ON customer_key = customer_id
