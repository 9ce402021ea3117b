-- uses: current_sales
SELECT CASE WHEN order_date < birthdate THEN 'n/a' WHEN age < 30 THEN '0-29' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' WHEN age >= 60 THEN '60+' ELSE 'n/a' END AS age_band,
       gender, marital_status, count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS order_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM (
    SELECT *, (strftime(order_date, '%Y%m%d')::INTEGER - strftime(birthdate, '%Y%m%d')::INTEGER) // 10000 AS age
    FROM current_sales
)
WHERE customer_key IS NOT NULL
GROUP BY ALL
