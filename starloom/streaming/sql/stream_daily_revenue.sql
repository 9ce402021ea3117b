-- uses: current_sales
SELECT order_date, category, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM current_sales
WHERE order_date IS NOT NULL
GROUP BY ALL
