-- uses: current_sales
WITH totals AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM current_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY category, year(order_month) ORDER BY order_month))::BIGINT AS revenue_ytd,
       (SELECT present.revenue / past.revenue - 1 FROM totals AS past
        WHERE past.category = present.category AND past.order_month = present.order_month - INTERVAL 1 MONTH
          AND past.revenue > 0) AS growth_month,
       (SELECT present.revenue / past.revenue - 1 FROM totals AS past
        WHERE past.category = present.category AND past.order_month = present.order_month - INTERVAL 1 YEAR
          AND past.revenue > 0) AS growth_year
FROM totals AS present
