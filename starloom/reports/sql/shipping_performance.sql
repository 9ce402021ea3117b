-- uses: current_sales
SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       count(*) FILTER (shipping_date > due_date) AS late_rows, avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_days,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_days
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS delay FROM current_sales)
WHERE delay >= 0
GROUP BY country, order_month
