WITH cells (table_name, column_name, value) AS (
    SELECT 'crm_cust_info', * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM crm_cust_info)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM crm_prd_info)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM crm_sales_details)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc_a101', * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM erp_loc_a101)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM erp_cust_az12)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM erp_px_cat_g1v2)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
),
feed_columns AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name SIMILAR TO '(crm|erp)_.*' AND column_name <> 'loaded_at'
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') NOT IN ('', value)) END AS padded_count,
       CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM feed_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
