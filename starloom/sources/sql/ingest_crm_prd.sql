-- uses: landed_lines
SELECT ids[1] AS prd_id, texts[2] AS prd_key, texts[3] AS prd_nm, ints[4] AS prd_cost, texts[5] AS prd_line,
       dates[6] AS prd_start_dt, file_path
FROM landed_lines
WHERE feed = 'crm_prd_info' AND accepted AND is_record
