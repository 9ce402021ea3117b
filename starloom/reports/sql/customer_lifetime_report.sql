-- uses: sales_lines, dim_customers
WITH lines AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM sales_lines
)
SELECT customer_key, customer_number, country, count(DISTINCT order_number) AS order_count,
       count(DISTINCT product_number) AS product_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM dim_customers
LEFT JOIN lines ON customer_id = customer_key
GROUP BY ALL
