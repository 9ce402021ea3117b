-- uses: sales_lines, scd2_customer, scd2_product
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM sales_lines
LEFT JOIN scd2_customer ON customer_key = customer_id
LEFT JOIN scd2_product USING (product_number)
