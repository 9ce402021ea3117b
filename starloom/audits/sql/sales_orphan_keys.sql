-- uses: current_sales
SELECT dimension, source_key, count(*) AS row_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'customer' AS dimension, customer_id::VARCHAR AS source_key, * FROM current_sales WHERE customer_key IS NULL
    UNION ALL SELECT 'product', product_number, * FROM current_sales WHERE product_key IS NULL
)
GROUP BY ALL
