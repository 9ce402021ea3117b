-- uses: fact_sales_as_of, dim_products
SELECT product_number, year(order_date)::INTEGER AS order_year, sum(quantity)::BIGINT AS units,
       sum(sales_amount)::BIGINT AS revenue, sum(quantity::BIGINT * cost)::BIGINT AS cost_of_sales,
       revenue - cost_of_sales AS margin, CASE WHEN revenue > 0 THEN margin / revenue END AS margin_rate,
       count(DISTINCT product_key) AS version_count
FROM fact_sales_as_of
JOIN dim_products USING (product_key)
WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL
GROUP BY product_number, order_year
