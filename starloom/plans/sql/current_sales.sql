-- Each order line with its current customer and the newest version of its product.
-- uses: sales_lines, dim_customers, dim_products
SELECT * REPLACE (coalesce(country, 'n/a') AS country, coalesce(category, 'n/a') AS category)
FROM sales_lines
LEFT JOIN dim_customers ON customer_key = customer_id
LEFT JOIN (
    SELECT * FROM dim_products
    QUALIFY row_number() OVER (PARTITION BY product_number ORDER BY start_date DESC NULLS LAST, product_key DESC) = 1
) USING (product_number)
