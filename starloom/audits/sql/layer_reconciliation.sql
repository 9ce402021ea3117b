-- uses: sales_lines, scd2_customer, scd2_product, fact_sales
WITH lines AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS bronze_rows,
           coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
           coalesce(sum(sales_amount), 0)::BIGINT AS silver_amount,
           count(*) FILTER (
               customer_id IN (SELECT customer_key FROM scd2_customer GROUP BY customer_key HAVING count(*) > 1)
               OR product_number IN (SELECT product_number FROM scd2_product GROUP BY 1 HAVING count(*) > 1)
           ) AS multiplied_rows
    FROM sales_lines
    GROUP BY order_month
),
gold AS (
    SELECT date_trunc('month', order_date)::DATE AS gold_month, count(*) AS gold_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM fact_sales
    GROUP BY gold_month
)
SELECT order_month, bronze_rows, bronze_amount, silver_amount, gold_rows, gold_amount, multiplied_rows
FROM lines
JOIN gold ON gold_month IS NOT DISTINCT FROM order_month
