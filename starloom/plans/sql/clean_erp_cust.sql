SELECT regexp_replace(cid, '^NAS', '') AS cid,
       CASE WHEN bdate <= loaded_at::DATE THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       loaded_at AS dwh_create_date
FROM erp_cust_az12
