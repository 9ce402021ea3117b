-- uses: current_sales
SELECT grouping(order_year, country, category)::INTEGER AS rollup_level, order_year, country, category,
       count(*) AS row_count, count(DISTINCT order_number) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM current_sales)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
