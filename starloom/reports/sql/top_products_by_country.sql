-- uses: current_sales
SELECT country, order_year, (row_number() OVER best_first)::INTEGER AS sales_rank, product_number, product_name,
       revenue, units
FROM (
    SELECT country, year(order_date)::INTEGER AS order_year, product_number, product_name,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM current_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY country, order_year ORDER BY revenue DESC, product_number)
QUALIFY sales_rank <= 10
