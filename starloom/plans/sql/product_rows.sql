-- The product feed cleaned row by row, still with its delivered key and its load time.
SELECT prd_id, prd_key AS source_key, replace(prd_key[1:5], '-', '_') AS cat_id, prd_key[7:] AS prd_key,
       trim(prd_nm, ' ') AS prd_nm, coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' '))
           WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring' WHEN 'S' THEN 'Other Sales' ELSE 'n/a'
       END AS prd_line,
       prd_start_dt, loaded_at
FROM crm_prd_info
