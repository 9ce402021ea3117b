-- uses: sales_lines
WITH measures AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_number) AS order_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM sales_lines
    WHERE customer_id IS NOT NULL AND order_date < '2025-01-01'
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM measures
