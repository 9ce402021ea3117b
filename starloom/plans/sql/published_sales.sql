-- uses: fact_sales, dim_customers, dim_products
SELECT fact_sales.* EXCLUDE (shipping_date, due_date), gender, country, category, cost
FROM fact_sales
LEFT JOIN dim_customers ON dim_customers.customer_key = fact_sales.customer_key
LEFT JOIN dim_products ON dim_products.product_key = fact_sales.product_key
