-- uses: current_sales
WITH days AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM crm_sales_details
)
SELECT snapshot_date, category, count(*) AS open_rows, count(DISTINCT order_number) AS open_orders,
       coalesce(sum(sales_amount), 0)::BIGINT AS open_amount,
       count(*) FILTER (due_date < snapshot_date) AS overdue_rows
FROM days
JOIN current_sales ON order_date <= snapshot_date AND (shipping_date IS NULL OR shipping_date > snapshot_date)
GROUP BY ALL
