SELECT replace(cid, '-', '') AS cid,
       CASE coalesce(trim(cntry, ' '), '')
           WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States' WHEN '' THEN 'n/a'
           ELSE trim(cntry, ' ')
       END AS cntry,
       loaded_at AS dwh_create_date
FROM erp_loc_a101
