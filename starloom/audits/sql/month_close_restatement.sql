-- uses: sales_lines
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (days_late <= 0) AS closed_rows,
       coalesce(sum(sales_amount) FILTER (days_late <= 0), 0)::BIGINT AS closed_revenue,
       count(*) FILTER (days_late > 0) AS late_rows,
       coalesce(sum(sales_amount) FILTER (days_late > 0), 0)::BIGINT AS late_revenue,
       (max(days_late) FILTER (days_late > 0))::INTEGER AS max_days_late
FROM (SELECT *, loaded_at::DATE - (last_day(order_date) + 10) AS days_late FROM sales_lines)
WHERE order_date IS NOT NULL
GROUP BY order_month
