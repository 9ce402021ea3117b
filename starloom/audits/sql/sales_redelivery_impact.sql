-- uses: sales_lines
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS row_count,
       count(*) FILTER (is_repeat) AS repeated_rows,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       coalesce(sum(sales_amount) FILTER (is_repeat), 0)::BIGINT AS repeated_revenue
FROM (
    SELECT *, 1 < row_number() OVER (
        PARTITION BY order_number, product_number, customer_id, sls_order_dt, sls_ship_dt, sls_due_dt,
                     sls_sales, quantity, sls_price
    ) AS is_repeat
    FROM sales_lines
)
GROUP BY ALL
