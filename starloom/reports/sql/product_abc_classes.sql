-- uses: sales_lines, dim_products
WITH revenues AS (
    SELECT product_number, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM (SELECT DISTINCT product_number FROM dim_products WHERE product_number IS NOT NULL)
    LEFT JOIN sales_lines USING (product_number)
    GROUP BY product_number
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS total
    FROM revenues
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_number)
)
SELECT product_number, revenue, sales_rank, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - revenue) < 80 * total THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
UNION ALL SELECT *, NULL, NULL, 'D' FROM revenues WHERE revenue <= 0
