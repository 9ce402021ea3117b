-- uses: sales_lines
SELECT date_trunc('month', loaded_at)::DATE AS load_month,
       count(*) AS row_count,
       count(sls_order_dt) + count(sls_ship_dt) + count(sls_due_dt)
           - count(order_date) - count(shipping_date) - count(due_date) AS dates_voided,
       count(sales_amount) FILTER (sls_sales IS NULL) AS amounts_filled,
       count(sls_sales) FILTER (sales_amount IS NULL) AS amounts_voided,
       count(*) FILTER (sales_amount <> sls_sales) AS amounts_changed,
       count(price) FILTER (coalesce(sls_price, 0) <= 0) AS prices_derived,
       (coalesce(sum(sales_amount), 0) - coalesce(sum(sls_sales), 0))::BIGINT AS amount_shift
FROM sales_lines
GROUP BY load_month
