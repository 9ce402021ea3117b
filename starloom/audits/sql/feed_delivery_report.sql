WITH deliveries (feed, loaded_at) AS (
    SELECT 'crm_cust_info', loaded_at FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', loaded_at FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', loaded_at FROM crm_sales_details
    UNION ALL SELECT 'erp_loc_a101', loaded_at FROM erp_loc_a101
    UNION ALL SELECT 'erp_cust_az12', loaded_at FROM erp_cust_az12
    UNION ALL SELECT 'erp_px_cat_g1v2', loaded_at FROM erp_px_cat_g1v2
)
SELECT *,
       (load_date - lag(load_date) OVER in_order - 1)::INTEGER AS days_missed,
       avg(row_count) OVER (in_order ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN row_count > usual_rows * 3 THEN 'surge' WHEN row_count * 3 < usual_rows THEN 'drop' ELSE 'normal' END
           AS volume
FROM (SELECT feed, loaded_at::DATE AS load_date, count(*) AS row_count FROM deliveries GROUP BY ALL)
WINDOW in_order AS (PARTITION BY feed ORDER BY load_date)
